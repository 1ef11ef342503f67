SELECT description, count(*) AS n_sales
FROM sale_items JOIN products ON id = product_id
GROUP BY description
ORDER BY n_sales DESC, description NULLS LAST
LIMIT 1
