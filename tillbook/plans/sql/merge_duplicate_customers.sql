WITH RECURSIVE folded AS (
    SELECT id, sex, birth_date,
           lower(regexp_replace(strip_accents(name), '[\s\v\x{85}\p{Z}]', '', 'g')) AS name
    FROM customers
), cuts AS (
    SELECT *, unnest(range(length(name))) AS head FROM folded
), near AS (
    -- a becomes b if the character after its first `head` ones is dropped, replaced or kept.
    SELECT DISTINCT a.id AS a, b.id AS b
    FROM cuts a JOIN folded b USING (sex, birth_date)
    WHERE b.name <> '' AND length(a.name) - length(b.name) IN (0, 1)
      AND left(a.name, head) = left(b.name, head)
      AND right(a.name, length(a.name) - head - 1) = right(b.name, length(a.name) - head - 1)
), links AS (
    SELECT a, b FROM near UNION SELECT b, a FROM near
), reach(id, other) AS (
    SELECT id, id FROM customers
    UNION
    SELECT id, b FROM reach JOIN links ON a = other
), spend AS (
    SELECT customer_id AS id, sum(quantity * unit_price) AS spent
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    GROUP BY customer_id
), records AS (
    SELECT id, min(other) AS person_id, coalesce(any_value(spent), 0) AS spent
    FROM reach LEFT JOIN spend USING (id)
    GROUP BY id
)
SELECT id AS customer_id, person_id, count(*) OVER person AS n_records,
       (sum(spent) OVER person)::DECIMAL(18, 2) AS person_spent,
       sum(spent) OVER person > 500 AND max(spent) OVER person <= 500 AS newly_eligible
FROM records
WINDOW person AS (PARTITION BY person_id)
