WITH RECURSIVE accepted AS (
    SELECT r.*
    FROM item_requests r ANTI JOIN sale_items USING (sale_id, product_id)
    WHERE sale_id IN (SELECT id FROM sale_headers) AND product_id IN (SELECT id FROM products)
      AND coalesce(quantity, 0) >= 0 AND coalesce(unit_price, 0) >= 0
    QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY seq) = 1
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM accepted
), walk(product_id, turn, stock, granted) AS (
    SELECT id, 0::BIGINT, stock::BIGINT, NULL::BOOLEAN FROM products
    UNION ALL
    SELECT q.product_id, q.turn, if(quantity <= stock, stock - quantity, stock), quantity <= stock
    FROM walk w JOIN queue q ON q.product_id = w.product_id AND q.turn = w.turn + 1
)
SELECT seq, sale_id, product_id, quantity,
       CASE WHEN quantity IS NULL THEN 'no_quantity' WHEN granted THEN 'served' ELSE 'short' END
           AS outcome,
       stock::INTEGER AS stock_after,
       if(outcome = 'short', quantity * unit_price, 0)::DECIMAL(18, 2) AS lost_revenue
FROM walk JOIN queue USING (product_id, turn)
