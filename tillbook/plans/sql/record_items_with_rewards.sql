WITH accepted AS (
    SELECT r.*
    FROM item_requests r ANTI JOIN sale_items USING (sale_id, product_id)
    WHERE sale_id IN (SELECT id FROM sale_headers) AND product_id IN (SELECT id FROM products)
      AND coalesce(quantity, 0) >= 0 AND coalesce(unit_price, 0) >= 0
    QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY seq) = 1
), running AS (
    SELECT seq, is_new, seller_id, customer_id,
           sum(coalesce(quantity * unit_price, 0))
               OVER (PARTITION BY seller_id ORDER BY is_new, seq) AS sold,
           sum(coalesce(quantity * unit_price, 0))
               OVER (PARTITION BY customer_id ORDER BY is_new, seq) AS spent
    FROM (SELECT *, false AS is_new FROM sale_items UNION ALL SELECT *, true FROM accepted)
    JOIN sale_headers ON id = sale_id
    QUALIFY is_new
)
SELECT 'bonus' AS kind, seller_id AS party_id, seq, sold::DECIMAL(18, 2) AS total,
       round(sold * 0.05, 2)::DECIMAL(18, 2) AS reward, 'inserted' AS action
FROM running
WHERE sold > 1000 AND seller_id IN (SELECT id FROM employees)
  AND seller_id NOT IN (SELECT employee_id FROM special_employees)
QUALIFY seq = min(seq) OVER (PARTITION BY seller_id)
UNION ALL
SELECT 'cashback', customer_id, seq, spent::DECIMAL(18, 2), round(spent * 0.02, 2)::DECIMAL(18, 2),
       if(customer_id IN (SELECT customer_id FROM special_customers), 'updated', 'inserted')
FROM running
WHERE spent > 500 AND customer_id IN (SELECT id FROM customers)
QUALIFY seq = max(seq) OVER (PARTITION BY customer_id)
