SELECT product_id, sum(quantity)::BIGINT AS units
FROM sale_items
GROUP BY product_id
ORDER BY units ASC NULLS FIRST, product_id
LIMIT 1
