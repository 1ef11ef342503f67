SELECT h.id AS sale_id, customer_id, seller_id, sale_date, count(seq) AS n_lines,
       sum(quantity)::BIGINT AS units, sum(quantity * unit_price)::DECIMAL(18, 2) AS amount,
       first(product_id ORDER BY quantity * unit_price DESC NULLS LAST, product_id)
           AS top_product_id
FROM sale_headers h LEFT JOIN sale_items i ON h.id = i.sale_id
GROUP BY h.id, customer_id, seller_id, sale_date
