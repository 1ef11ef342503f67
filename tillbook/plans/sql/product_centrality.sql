WITH RECURSIVE baskets AS (
    SELECT sale_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT sale_id, product_id FROM sale_items)
), pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS shared, x.n AS n_a, y.n AS n_b
    FROM baskets x JOIN baskets y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b, shared, (sum(shared) OVER (PARTITION BY a))::BIGINT AS strength,
           count(DISTINCT a) OVER () AS n
    FROM pairs
    WHERE shared >= 2
), scores(step, product_id, score) AS (
    SELECT DISTINCT 0, a, 1::DOUBLE / n FROM links
    UNION ALL
    SELECT step + 1, b, 0.15::DOUBLE / n + 0.85 * sum(score * shared / strength)
    FROM scores JOIN links ON a = product_id
    WHERE step < 20
    GROUP BY step, b, n
)
SELECT DISTINCT product_id, strength, score FROM scores JOIN links ON a = product_id WHERE step = 20
