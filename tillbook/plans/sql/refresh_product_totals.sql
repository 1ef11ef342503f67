WITH accepted AS (
    SELECT r.*
    FROM item_requests r ANTI JOIN sale_items USING (sale_id, product_id)
    WHERE sale_id IN (SELECT id FROM sale_headers) AND product_id IN (SELECT id FROM products)
      AND coalesce(quantity, 0) >= 0 AND coalesce(unit_price, 0) >= 0
    QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY seq) = 1
)
SELECT product_id, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue, count(*) FILTER (is_new) AS new_lines
FROM (SELECT *, false AS is_new FROM sale_items UNION ALL SELECT *, true FROM accepted)
JOIN products ON id = product_id
GROUP BY product_id
