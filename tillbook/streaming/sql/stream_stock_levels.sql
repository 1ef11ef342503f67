WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM item_requests WHERE quantity IS NOT NULL)
), walk(product_id, turn, stock, granted) AS (
    SELECT id, 0::BIGINT, stock::BIGINT, NULL::BOOLEAN FROM products
    UNION ALL
    SELECT q.product_id, q.turn, if(quantity <= stock, stock - quantity, stock), quantity <= stock
    FROM walk w JOIN queue q ON q.product_id = w.product_id AND q.turn = w.turn + 1
)
SELECT product_id, arg_max(stock, turn) AS stock,
       coalesce(sum(quantity) FILTER (NOT granted), 0)::BIGINT AS units_refused,
       min(seq) FILTER (NOT granted) AS first_refused_seq
FROM walk LEFT JOIN queue USING (product_id, turn)
GROUP BY product_id
