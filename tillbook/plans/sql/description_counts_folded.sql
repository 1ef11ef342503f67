SELECT min(id) AS first_product_id, first(description ORDER BY id) AS description,
       count(DISTINCT id) AS n_products, count(seq) AS n_sales
FROM products p LEFT JOIN sale_items ON id = product_id
GROUP BY lower(strip_accents(p.description))
