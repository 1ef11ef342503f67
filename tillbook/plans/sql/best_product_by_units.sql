SELECT product_id, sum(quantity)::BIGINT AS units
FROM sale_items
GROUP BY product_id
ORDER BY units DESC NULLS LAST, product_id
LIMIT 1
