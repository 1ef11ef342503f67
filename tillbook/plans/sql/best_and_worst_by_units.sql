WITH sold AS (SELECT product_id, sum(quantity)::BIGINT AS units FROM sale_items GROUP BY product_id)
SELECT 'best' AS side,
       (row_number() OVER (ORDER BY units DESC NULLS LAST, product_id))::INTEGER AS place, *
FROM sold
QUALIFY place <= 20
UNION ALL
SELECT 'worst' AS side,
       (row_number() OVER (ORDER BY units ASC NULLS FIRST, product_id))::INTEGER AS place, *
FROM sold
QUALIFY place <= 20
