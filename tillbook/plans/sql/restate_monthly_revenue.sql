WITH accepted AS (
    SELECT r.*
    FROM item_requests r ANTI JOIN sale_items USING (sale_id, product_id)
    WHERE sale_id IN (SELECT id FROM sale_headers) AND product_id IN (SELECT id FROM products)
      AND coalesce(quantity, 0) >= 0 AND coalesce(unit_price, 0) >= 0
    QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY seq) = 1
)
SELECT date_trunc('month', sale_date)::DATE AS month, count(*) FILTER (NOT is_new) AS lines_before,
       coalesce(sum(quantity * unit_price) FILTER (NOT is_new), 0)::DECIMAL(18, 2)
           AS revenue_before,
       count(*) AS lines_after,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue_after,
       bool_or(is_new) AND bool_or(NOT is_new) AS restated
FROM (SELECT *, false AS is_new FROM sale_items UNION ALL SELECT *, true FROM accepted)
JOIN sale_headers ON id = sale_id
GROUP BY 1
