SELECT i.*, customer_id, seller_id, sale_date, (quantity * unit_price)::DECIMAL(18, 2) AS amount
FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
