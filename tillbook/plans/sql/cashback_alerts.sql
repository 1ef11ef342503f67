WITH cashback_lines AS (
    SELECT seq, customer_id, sale_date,
           (sum(coalesce(quantity * unit_price, 0))
                OVER (PARTITION BY customer_id ORDER BY seq))::DECIMAL(18, 2) AS total,
           round(total::DECIMAL(30, 2) * 0.02, 2)::DECIMAL(18, 2) AS cashback
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE customer_id IS NOT NULL
    QUALIFY total > 500
)
SELECT seq, customer_id, total, cashback, 'Total cashback necessário: R$ ' || cashback AS message
FROM cashback_lines
