WITH earners AS (
    SELECT product_id, sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
    FROM sale_items JOIN products ON id = product_id
    GROUP BY product_id
    HAVING revenue > 0
), ranked AS (
    SELECT product_id, row_number() OVER by_revenue AS place, revenue,
           sum(revenue) OVER by_revenue AS reached, sum(revenue) OVER () AS whole
    FROM earners
    WINDOW by_revenue AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, place, revenue, reached::DECIMAL(18, 2) AS cumulative_revenue,
       CASE WHEN reached - revenue < whole * 0.80 THEN 'A'
            WHEN reached - revenue < whole * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
