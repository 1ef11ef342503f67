WITH spend AS (
    SELECT customer_id, sum(quantity * unit_price) AS spent
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    GROUP BY customer_id
), members AS (
    SELECT customer_id, sum(cashback)::DECIMAL(18, 2) AS balance, count(*) AS n_rows
    FROM special_customers
    GROUP BY customer_id
)
SELECT customer_id, coalesce(spent, 0)::DECIMAL(18, 2) AS total_spent,
       if(spent > 500, round(spent * 0.02, 2), 0)::DECIMAL(18, 2) AS due, balance,
       CASE WHEN n_rows IS NULL THEN 'missing' WHEN total_spent <= 500 THEN 'unearned'
            WHEN balance IS NULL THEN 'unknown' WHEN balance > due THEN 'over'
            ELSE 'covered' END AS status
FROM spend FULL JOIN members USING (customer_id)
WHERE customer_id IS NOT NULL AND (n_rows IS NOT NULL OR spent > 500)
