SELECT product_id, price, count(*) AS n_lines,
       count(*) FILTER (unit_price < price) AS n_below,
       count(*) FILTER (unit_price > price) AS n_above,
       list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price,
       sum(quantity * (unit_price - price))::DECIMAL(18, 2) AS revenue_gap
FROM sale_items JOIN products ON id = product_id
WHERE quantity > 0 AND unit_price IS NOT NULL
GROUP BY product_id, price
