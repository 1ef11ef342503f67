WITH accepted AS (
    SELECT r.*
    FROM item_requests r ANTI JOIN sale_items USING (sale_id, product_id)
    WHERE sale_id IN (SELECT id FROM sale_headers) AND product_id IN (SELECT id FROM products)
      AND coalesce(quantity, 0) >= 0 AND coalesce(unit_price, 0) >= 0
    QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY seq) = 1
), lines AS (
    SELECT l.*, seller_id, customer_id, quantity * unit_price AS amount
    FROM (SELECT 'before' AS stage, * FROM sale_items
          UNION ALL SELECT 'after', * FROM sale_items
          UNION ALL SELECT 'after', * FROM accepted) l
    LEFT JOIN sale_headers ON id = sale_id
)
SELECT stage, 'product_totals' AS view_name, id, name, sum(quantity)::BIGINT AS units,
       sum(amount)::DECIMAL(18, 2) AS amount
FROM lines JOIN products ON id = product_id
GROUP BY ALL
UNION ALL
SELECT stage, 'employee_sales_totals', id, name, NULL, sum(amount)::DECIMAL(18, 2)
FROM lines JOIN employees ON id = seller_id
GROUP BY ALL
UNION ALL
SELECT stage, 'special_customer_spend', id, name, NULL, sum(amount)::DECIMAL(18, 2)
FROM lines JOIN customers c ON id = customer_id
WHERE id IN (SELECT customer_id FROM special_customers)
  AND (stage = 'before'
       OR NOT EXISTS (FROM cashback_updates u WHERE u.customer_id = c.id AND u.cashback = 0))
GROUP BY ALL
