WITH stripped AS (
    SELECT DISTINCT seq,
           regexp_replace(COLUMNS(['employee_id', 'name', 'description', 'stock', 'price']),
                          '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
    FROM product_requests
), typed AS (
    SELECT seq, description, coalesce(nullif(name, ''), left(description, 100)) AS name,
           CASE WHEN regexp_full_match(employee_id, '[+-]?[0-9]+')
                THEN try_cast(employee_id AS BIGINT) END AS submitter,
           CASE WHEN regexp_full_match(stock, '[+-]?[0-9]+')
                THEN try_cast(stock AS INTEGER) END AS stock,
           CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(round(try_cast(price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END
                    AS price
    FROM stripped
), decided AS (
    SELECT t.*,
           CASE WHEN e.id IS NULL THEN 'unknown_employee'
                WHEN e.role NOT IN ('gerente', 'CEO') THEN 'forbidden'
                WHEN stock IS NULL THEN 'bad_stock'
                WHEN price IS NULL THEN 'bad_price'
                WHEN t.name IS NULL OR length(t.name) > 100 THEN 'bad_name'
                ELSE 'accepted' END AS status
    FROM typed t LEFT JOIN employees e ON e.id = t.submitter
)
SELECT seq, status,
       (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY seq) AS id,
       name, 'Peixe' AS type, price, stock, description
FROM decided
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT seq, status FROM decided WHERE status <> 'accepted'
