WITH cashback_lines AS (
    SELECT seq, customer_id, sale_date,
           (sum(coalesce(quantity * unit_price, 0))
                OVER (PARTITION BY customer_id ORDER BY seq))::DECIMAL(18, 2) AS total,
           round(total::DECIMAL(30, 2) * 0.02, 2)::DECIMAL(18, 2) AS cashback
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE customer_id IS NOT NULL
    QUALIFY total > 500
), due AS (
    SELECT customer_id, name, sex, age, arg_max(cashback, seq) AS cashback, min(seq) AS first_seq
    FROM cashback_lines JOIN customers ON id = customer_id
    GROUP BY customer_id, name, sex, age
)
SELECT s.id, s.name, s.sex, s.age, s.customer_id, coalesce(d.cashback, s.cashback) AS cashback,
       if(d.customer_id IS NULL, 'kept', 'updated') AS action
FROM special_customers s LEFT JOIN due d USING (customer_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM special_customers)
           + row_number() OVER (ORDER BY first_seq),
       name, sex, age, customer_id, cashback, 'inserted'
FROM due ANTI JOIN special_customers USING (customer_id)
