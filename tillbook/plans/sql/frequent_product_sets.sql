WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT DISTINCT sale_id, product_id FROM sale_items
), found(sale_id, members, n_sales) AS (
    SELECT sale_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM baskets
    UNION ALL
    SELECT sale_id, list_append(members, product_id),
           count(*) OVER (PARTITION BY members, product_id)
    FROM found JOIN baskets USING (sale_id)
    WHERE product_id > members[-1]
      AND n_sales >= 10 AND n_sales * 1000 >= (SELECT count(DISTINCT sale_id) FROM baskets)
)
SELECT DISTINCT array_to_string(members, ',') AS product_ids, len(members)::INTEGER AS set_size,
       n_sales
FROM found
WHERE len(members) > 1
  AND n_sales >= 10 AND n_sales * 1000 >= (SELECT count(DISTINCT sale_id) FROM baskets)
