WITH bonus_lines AS (
    SELECT seq, seller_id, sale_date,
           (sum(coalesce(quantity * unit_price, 0))
                OVER (PARTITION BY seller_id ORDER BY seq))::DECIMAL(18, 2) AS total,
           round(total::DECIMAL(30, 2) * 0.05, 2)::DECIMAL(18, 2) AS bonus
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE seller_id IS NOT NULL
    QUALIFY total > 1000
)
SELECT *, false AS is_new FROM special_employees
UNION ALL
SELECT id, name, role, arg_min(bonus, seq), true
FROM bonus_lines JOIN employees ON id = seller_id
WHERE id NOT IN (SELECT employee_id FROM special_employees)
GROUP BY id, name, role
