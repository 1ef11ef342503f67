WITH headers AS (
    SELECT h.id,
           CASE WHEN customer_id IS NOT NULL AND c.id IS NULL THEN 'unknown_customer'
                WHEN seller_id IS NOT NULL AND e.id IS NULL THEN 'unknown_seller'
                ELSE 'kept' END AS status
    FROM sale_headers h
    LEFT JOIN customers c ON c.id = customer_id
    LEFT JOIN employees e ON e.id = seller_id
), judged(table_name, status, key, amount) AS (
    SELECT 'sale_items',
           CASE WHEN h.id IS NULL THEN 'unknown_sale'
                WHEN h.status <> 'kept' THEN 'rejected_sale'
                WHEN p.id IS NULL THEN 'unknown_product'
                WHEN seq > min(seq) OVER (PARTITION BY sale_id, product_id) THEN 'duplicate'
                ELSE 'kept' END,
           seq, coalesce(quantity * unit_price, 0)
    FROM sale_items LEFT JOIN headers h ON h.id = sale_id LEFT JOIN products p ON p.id = product_id
    UNION ALL
    SELECT 'special_customers',
           CASE WHEN customer_id IS NULL THEN 'kept'
                WHEN c.id IS NULL THEN 'unknown_customer'
                WHEN m.id > min(m.id) OVER (PARTITION BY customer_id) THEN 'duplicate'
                ELSE 'kept' END,
           m.id, coalesce(cashback, 0)
    FROM special_customers m LEFT JOIN customers c ON c.id = customer_id
    UNION ALL SELECT 'special_employees', 'kept', employee_id, coalesce(bonus, 0) FROM special_employees
    UNION ALL SELECT 'sale_headers', status, id, NULL FROM headers
    UNION ALL SELECT 'customers', 'kept', id, NULL FROM customers
    UNION ALL SELECT 'products', 'kept', id, NULL FROM products
    UNION ALL SELECT 'employees', 'kept', id, NULL FROM employees
)
SELECT table_name, status, count(*) AS n_rows, min(key) AS first_row,
       sum(amount)::DECIMAL(18, 2) AS amount
FROM judged
GROUP BY ALL
