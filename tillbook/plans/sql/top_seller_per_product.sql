SELECT product_id, seller_id, name, sum(quantity)::BIGINT AS units,
       count(*) OVER (PARTITION BY product_id) AS n_sellers
FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id JOIN employees e ON e.id = h.seller_id
GROUP BY product_id, seller_id, name
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY sum(quantity) DESC NULLS LAST, seller_id) = 1
