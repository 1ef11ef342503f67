WITH edits AS (
    SELECT customer_id, count(*) FILTER (cashback = 0) > 0 AS redeemed, max(seq) AS last_seq,
           first(cashback ORDER BY seq DESC) AS balance
    FROM cashback_updates
    GROUP BY customer_id
), initial AS (
    SELECT customer_id, true AS was_member, coalesce(redeemed, false) AS removed,
           if(last_seq IS NULL, cashback, balance) AS edited
    FROM special_customers LEFT JOIN edits USING (customer_id)
    WHERE customer_id IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY customer_id)
), qualified AS (
    SELECT customer_id, round(sum(quantity * unit_price) * 0.02, 2)::DECIMAL(18, 2) AS earned
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    JOIN customers c ON c.id = h.customer_id
    GROUP BY customer_id
    HAVING sum(quantity * unit_price) > 500 AND bool_or(sale_date >= DATE '2024-10-01')
)
SELECT customer_id,
       CASE WHEN was_member IS NULL THEN 'joined'
            WHEN earned IS NOT NULL THEN if(removed, 'rejoined', 'refreshed')
            ELSE if(removed, 'removed', 'kept') END AS outcome,
       coalesce(earned, if(removed, NULL, edited)) AS cashback
FROM initial FULL JOIN qualified USING (customer_id)
