SELECT description, count(*) AS n_sales
FROM sale_headers JOIN products USING (id)
GROUP BY description
ORDER BY n_sales DESC, description NULLS LAST
LIMIT 1
