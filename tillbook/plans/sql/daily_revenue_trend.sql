WITH lines AS (
    SELECT type, sale_date, customer_id, coalesce(quantity * unit_price, 0) AS amount
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id JOIN products p ON p.id = i.product_id
    WHERE sale_date IS NOT NULL
)
SELECT type, l.sale_date + days_ago::INTEGER AS sale_date,
       (sum(amount) FILTER (days_ago = 0))::DECIMAL(18, 2) AS revenue,
       (sum(amount) FILTER (days_ago < 7))::DECIMAL(18, 2) AS revenue_7d,
       sum(amount)::DECIMAL(18, 2) AS revenue_28d,
       count(DISTINCT customer_id) AS buyers_28d
FROM (SELECT *, unnest(range(28)) AS days_ago FROM lines) l
GROUP BY 1, 2
HAVING min(days_ago) = 0
