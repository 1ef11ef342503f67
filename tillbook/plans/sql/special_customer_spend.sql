SELECT c.id, c.name, sum(quantity * unit_price)::DECIMAL(18, 2) AS total_spent
FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id JOIN customers c ON c.id = h.customer_id
WHERE c.id IN (SELECT customer_id FROM special_customers)
GROUP BY c.id, c.name
