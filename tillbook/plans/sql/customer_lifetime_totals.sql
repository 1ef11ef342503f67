WITH lines AS (SELECT * FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id)
SELECT customer_id, sum(quantity * unit_price)::DECIMAL(18, 2) AS total
FROM lines
WHERE customer_id IN (SELECT customer_id FROM lines WHERE sale_date >= DATE '2024-12-01')
GROUP BY customer_id
