WITH lines AS (
    SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, type, customer_id,
           i.*
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id JOIN products p ON p.id = i.product_id
)
SELECT CASE grouping(year, month, type) WHEN 0 THEN 'type' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
                                        ELSE 'all' END AS level,
       year, month, type, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT sale_id) AS n_sales, count(DISTINCT customer_id) AS n_customers
FROM lines
GROUP BY ROLLUP (year, month, type)
HAVING count(*) > 0
