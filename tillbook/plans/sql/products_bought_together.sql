WITH baskets AS (
    SELECT sale_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT sale_id, product_id FROM sale_items)
), pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS shared, x.n AS n_a, y.n AS n_b
    FROM baskets x JOIN baskets y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id
    GROUP BY ALL
)
SELECT a AS product_a, b AS product_b, shared AS n_together, n_a, n_b,
       shared / n_a AS confidence_a, shared / n_b AS confidence_b,
       shared * (SELECT count(DISTINCT sale_id) FROM sale_items) / (n_a * n_b) AS lift
FROM pairs
WHERE a < b AND shared >= 5
