WITH RECURSIVE baskets AS (
    SELECT sale_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT sale_id, product_id FROM sale_items)
), pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS shared, x.n AS n_a, y.n AS n_b
    FROM baskets x JOIN baskets y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id
    GROUP BY ALL
), links AS (
    SELECT a, b FROM pairs WHERE shared >= 3 AND shared * 5 >= n_a AND shared * 5 >= n_b
), reach(product_id, other) AS (
    SELECT product_id, product_id FROM sale_items
    UNION
    SELECT product_id, b FROM reach JOIN links ON a = other
)
SELECT product_id, min(other) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE a = product_id) AS n_links
FROM reach
GROUP BY product_id
