SELECT 'sale_headers.customer_id' AS foreign_key, c.customer_id AS missing_id,
       count(*) AS n_rows, min(c.id) AS first_row
FROM sale_headers c ANTI JOIN customers p ON p.id = c.customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id
UNION ALL
SELECT 'special_customers.customer_id' AS foreign_key, c.customer_id AS missing_id,
       count(*) AS n_rows, min(c.id) AS first_row
FROM special_customers c ANTI JOIN customers p ON p.id = c.customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id
UNION ALL
SELECT 'sale_headers.seller_id' AS foreign_key, c.seller_id AS missing_id,
       count(*) AS n_rows, min(c.id) AS first_row
FROM sale_headers c ANTI JOIN employees p ON p.id = c.seller_id
WHERE c.seller_id IS NOT NULL
GROUP BY c.seller_id
UNION ALL
SELECT 'sale_items.sale_id' AS foreign_key, c.sale_id AS missing_id,
       count(*) AS n_rows, min(c.seq) AS first_row
FROM sale_items c ANTI JOIN sale_headers p ON p.id = c.sale_id
WHERE c.sale_id IS NOT NULL
GROUP BY c.sale_id
UNION ALL
SELECT 'sale_items.product_id' AS foreign_key, c.product_id AS missing_id,
       count(*) AS n_rows, min(c.seq) AS first_row
FROM sale_items c ANTI JOIN products p ON p.id = c.product_id
WHERE c.product_id IS NOT NULL
GROUP BY c.product_id
