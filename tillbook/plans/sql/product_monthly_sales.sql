WITH sold AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS month,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, m.revenue AS prior_month_revenue, y.revenue AS prior_year_revenue,
       (sum(s.revenue) OVER (PARTITION BY s.product_id ORDER BY s.month))::DECIMAL(18, 2)
           AS revenue_to_date
FROM sold s
LEFT JOIN sold m ON m.product_id = s.product_id AND m.month = s.month - INTERVAL 1 MONTH
LEFT JOIN sold y ON y.product_id = s.product_id AND y.month = s.month - INTERVAL 12 MONTH
