SELECT e.id, e.name, sum(quantity)::BIGINT AS units
FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id JOIN employees e ON e.id = h.seller_id
WHERE i.product_id = (SELECT product_id FROM sale_items GROUP BY product_id
                      ORDER BY sum(quantity) DESC NULLS LAST, product_id LIMIT 1)
GROUP BY e.id, e.name
ORDER BY units DESC NULLS LAST, e.id
LIMIT 1
