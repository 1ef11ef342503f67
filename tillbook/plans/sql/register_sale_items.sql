WITH screened AS (
    SELECT DISTINCT r.*,
           CASE WHEN sale_id IS NULL OR product_id IS NULL THEN 'missing_key'
                WHEN quantity < 0 OR unit_price < 0 THEN 'negative'
                WHEN sale_id NOT IN (SELECT id FROM sale_headers) THEN 'unknown_sale'
                WHEN product_id NOT IN (SELECT id FROM products) THEN 'unknown_product'
                WHEN EXISTS (SELECT 1 FROM sale_items i
                             WHERE i.sale_id = r.sale_id AND i.product_id = r.product_id)
                THEN 'already_stored' END AS fault
    FROM item_requests r
)
SELECT seq,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN seq > min(seq) OVER (PARTITION BY sale_id, product_id, fault) THEN 'duplicate'
            ELSE 'accepted' END AS status,
       sale_id, product_id, quantity, unit_price
FROM screened
