WITH lines AS (
    SELECT product_id, quantity, sale_date
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE sale_date <= DATE '2024-12-31'
), paced AS (
    SELECT p.id AS product_id, stock, (stock * price)::DECIMAL(18, 2) AS stock_value,
           coalesce(sum(quantity) FILTER (sale_date >= DATE '2024-10-03'), 0)::BIGINT AS units_90d,
           max(sale_date) AS last_sale_date
    FROM products p LEFT JOIN lines l ON l.product_id = p.id
    GROUP BY p.id, stock, price
)
SELECT *,
       CASE WHEN stock > 0 AND units_90d > 0 THEN stock::BIGINT * 90 // units_90d END
           AS days_of_cover,
       CASE WHEN stock <= 0 THEN 'out' WHEN last_sale_date IS NULL THEN 'never_sold'
            WHEN units_90d <= 0 THEN 'idle' ELSE 'selling' END AS state
FROM paced
