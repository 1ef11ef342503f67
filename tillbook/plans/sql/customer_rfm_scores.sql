WITH buyers AS (
    SELECT customer_id, max(sale_date) AS last_sale_date, count(DISTINCT sale_id) AS n_sales,
           coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS total_spent
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    JOIN customers c ON c.id = h.customer_id
    WHERE sale_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_sale_date) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_sales) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER
           AS spend_score
FROM buyers
