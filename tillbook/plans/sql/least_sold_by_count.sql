SELECT p.id AS product_id, description, count(seq) AS n_sales
FROM products p LEFT JOIN sale_items i ON p.id = i.product_id
GROUP BY p.id, description
ORDER BY n_sales, p.id
LIMIT 1
