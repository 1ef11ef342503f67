WITH accepted AS (
    SELECT r.*
    FROM item_requests r ANTI JOIN sale_items USING (sale_id, product_id)
    WHERE sale_id IN (SELECT id FROM sale_headers) AND product_id IN (SELECT id FROM products)
      AND coalesce(quantity, 0) >= 0 AND coalesce(unit_price, 0) >= 0
    QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY seq) = 1
), lines AS (
    SELECT seq, is_new, seller_id, customer_id, coalesce(quantity * unit_price, 0) AS amount
    FROM (SELECT *, false AS is_new FROM sale_items UNION ALL SELECT *, true FROM accepted)
    JOIN sale_headers ON id = sale_id
), by_party AS (
    SELECT *, 'bonus' AS kind, seller_id AS party_id, 1000 AS threshold, 0.05 AS rate,
           seller_id NOT IN (SELECT employee_id FROM special_employees) AS may_earn
    FROM lines WHERE seller_id IN (SELECT id FROM employees)
    UNION ALL
    SELECT *, 'cashback', customer_id, 500, 0.02, true
    FROM lines WHERE customer_id IN (SELECT id FROM customers)
), running AS (
    SELECT *, is_new AND may_earn AND so_far > threshold AS earns
    FROM (SELECT *, sum(amount) OVER (PARTITION BY kind, party_id ORDER BY is_new, seq) AS so_far
          FROM by_party)
)
SELECT kind, party_id, coalesce(sum(amount) FILTER (NOT is_new), 0)::DECIMAL(18, 2) AS opening,
       sum(amount)::DECIMAL(18, 2) AS total,
       if(kind = 'bonus', min(seq) FILTER (earns), max(seq) FILTER (earns)) AS seq,
       round(rate * if(kind = 'bonus', arg_min(so_far, seq) FILTER (earns),
                       arg_max(so_far, seq) FILTER (earns)), 2)::DECIMAL(18, 2) AS reward
FROM running
GROUP BY kind, party_id, rate
HAVING bool_or(is_new)
