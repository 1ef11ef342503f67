SELECT e.id, e.name, sum(quantity * unit_price)::DECIMAL(18, 2) AS total_sales
FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id JOIN employees e ON e.id = h.seller_id
GROUP BY e.id, e.name
