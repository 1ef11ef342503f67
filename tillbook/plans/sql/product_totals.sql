SELECT product_id, name, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
FROM sale_items JOIN products ON id = product_id
GROUP BY product_id, name
