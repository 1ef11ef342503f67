WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM item_requests WHERE quantity IS NOT NULL)
), walk(product_id, turn, stock, granted) AS (
    SELECT id, 0::BIGINT, stock::BIGINT, NULL::BOOLEAN FROM products
    UNION ALL
    SELECT q.product_id, q.turn,
           if(stock - quantity BETWEEN 0 AND 2147483647, stock - quantity, stock),
           stock - quantity BETWEEN 0 AND 2147483647
    FROM walk w JOIN queue q ON q.product_id = w.product_id AND q.turn = w.turn + 1
)
SELECT product_id AS id, arg_max(w.stock, turn)::INTEGER AS stock,
       count(*) FILTER (w.granted) AS granted, count(*) FILTER (NOT w.granted) AS refused
FROM walk w
GROUP BY product_id
