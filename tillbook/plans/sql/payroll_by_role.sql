WITH bonus_lines AS (
    SELECT seq, seller_id, sale_date,
           (sum(coalesce(quantity * unit_price, 0))
                OVER (PARTITION BY seller_id ORDER BY seq))::DECIMAL(18, 2) AS total,
           round(total::DECIMAL(30, 2) * 0.05, 2)::DECIMAL(18, 2) AS bonus
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE seller_id IS NOT NULL
    QUALIFY total > 1000
), due AS (
    SELECT seller_id, arg_min(bonus, seq) AS bonus
    FROM bonus_lines
    WHERE seller_id NOT IN (SELECT employee_id FROM special_employees)
    GROUP BY seller_id
)
SELECT e.role, count(*) AS headcount, sum(salary)::DECIMAL(18, 2) AS salaries,
       sum(round(salary * 1.05, 2))::DECIMAL(18, 2) AS raised_salaries,
       coalesce(sum(s.bonus), 0)::DECIMAL(18, 2) AS stored_bonus,
       coalesce(sum(d.bonus), 0)::DECIMAL(18, 2) AS new_bonus,
       (raised_salaries + stored_bonus + new_bonus)::DECIMAL(18, 2) AS total_cost
FROM employees e
LEFT JOIN special_employees s ON s.employee_id = e.id
LEFT JOIN due d ON d.seller_id = e.id
GROUP BY e.role
