WITH bonus_lines AS (
    SELECT seq, seller_id, sale_date,
           (sum(coalesce(quantity * unit_price, 0))
                OVER (PARTITION BY seller_id ORDER BY seq))::DECIMAL(18, 2) AS total,
           round(total::DECIMAL(30, 2) * 0.05, 2)::DECIMAL(18, 2) AS bonus
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE seller_id IS NOT NULL
    QUALIFY total > 1000
), cashback_lines AS (
    SELECT seq, customer_id, sale_date,
           (sum(coalesce(quantity * unit_price, 0))
                OVER (PARTITION BY customer_id ORDER BY seq))::DECIMAL(18, 2) AS total,
           round(total::DECIMAL(30, 2) * 0.02, 2)::DECIMAL(18, 2) AS cashback
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE customer_id IS NOT NULL
    QUALIFY total > 500
), bonuses AS (
    SELECT min(seq) AS seq, arg_min(bonus, seq) AS bonus FROM bonus_lines GROUP BY seller_id
), top_ups AS (
    SELECT seq, cashback - lag(cashback, 1, 0) OVER earlier AS cost,
           row_number() OVER earlier AS nth
    FROM cashback_lines
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY seq)
)
SELECT date_trunc('month', sale_date)::DATE AS month,
       count(bonus) AS new_bonuses, coalesce(sum(bonus), 0)::DECIMAL(18, 2) AS bonus_cost,
       count(*) FILTER (nth = 1) AS new_members,
       coalesce(sum(cost), 0)::DECIMAL(18, 2) AS cashback_cost
FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
LEFT JOIN bonuses USING (seq)
LEFT JOIN top_ups USING (seq)
GROUP BY 1
