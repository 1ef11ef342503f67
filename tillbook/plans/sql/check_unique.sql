WITH requests AS (
    SELECT DISTINCT * FROM item_requests WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
), holders AS (
    SELECT *
    FROM (SELECT 'stored' AS holder, * FROM sale_items UNION ALL SELECT 'request', * FROM requests)
    QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY holder DESC, seq) = 1
)
SELECT r.seq, sale_id, product_id, holder, h.seq AS holder_seq,
       r.quantity IS NOT DISTINCT FROM h.quantity
           AND r.unit_price IS NOT DISTINCT FROM h.unit_price AS same_values
FROM requests r JOIN holders h USING (sale_id, product_id)
WHERE holder = 'stored' OR h.seq < r.seq
