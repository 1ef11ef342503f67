WITH sellers AS (
    SELECT date_trunc('month', sale_date)::DATE AS month, seller_id,
           count(DISTINCT sale_id) AS n_sales,
           coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id JOIN employees e ON e.id = h.seller_id
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS place,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month), 0)::DOUBLE AS share
FROM sellers
