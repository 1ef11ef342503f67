WITH sales AS (
    SELECT sale_id, customer_id, seller_id, sale_date, count(*) AS n_lines,
           sum(quantity * unit_price)::DECIMAL(18, 2) AS amount,
           list_sort(list(DISTINCT concat(product_id, '/', quantity, '/', unit_price))) AS lines
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY sale_id, customer_id, seller_id, sale_date
)
SELECT sale_id,
       min(sale_id) OVER (PARTITION BY customer_id, seller_id, sale_date, lines) AS first_sale_id,
       n_lines, amount
FROM sales
QUALIFY sale_id > first_sale_id
