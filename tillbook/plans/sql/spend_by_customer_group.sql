WITH lines AS (SELECT * FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id),
grouped AS (
    SELECT id, sex, (floor(age / 10.0) * 10)::BIGINT AS age_band,
           EXISTS (SELECT 1 FROM special_customers s WHERE s.customer_id = c.id) AS is_member
    FROM customers c
)
SELECT sex, age_band, is_member, count(DISTINCT g.id) AS n_customers,
       count(DISTINCT customer_id) AS n_buyers, count(DISTINCT sale_id) AS n_sales,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS total_spent
FROM grouped g LEFT JOIN lines l ON l.customer_id = g.id
GROUP BY sex, age_band, is_member
