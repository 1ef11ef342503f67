SELECT 'Mais vendido' AS label, month(sale_date)::INTEGER AS month, p.id, p.name,
       sum(quantity)::BIGINT AS units, sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id JOIN products p ON p.id = i.product_id
WHERE i.product_id = (SELECT product_id FROM sale_items GROUP BY product_id
                      ORDER BY sum(quantity) DESC NULLS LAST, product_id LIMIT 1)
GROUP BY ALL
