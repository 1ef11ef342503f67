SELECT seller_id, sale_date, count(DISTINCT sale_id) AS n_sales, count(*) AS n_lines,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue
FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
WHERE seller_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY seller_id, sale_date
