WITH edits AS (
    SELECT customer_id, count(*) FILTER (cashback = 0) > 0 AS redeemed, max(seq) AS last_seq,
           first(cashback ORDER BY seq DESC) AS balance
    FROM cashback_updates
    GROUP BY customer_id
)
SELECT id, name, sex, age, customer_id, if(last_seq IS NULL, cashback, balance) AS cashback
FROM special_customers LEFT JOIN edits USING (customer_id)
WHERE redeemed IS NOT TRUE
