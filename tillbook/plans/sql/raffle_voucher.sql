WITH winner AS (
    SELECT id AS customer_id,
           CASE WHEN id IN (SELECT customer_id FROM special_customers) THEN 200 ELSE 100 END
               AS voucher
    FROM customers
    ORDER BY md5('42:' || id), id
    LIMIT 1
)
SELECT *, 'Cliente ' || customer_id || ' ganhou um voucher de R$' || voucher || '!' AS message
FROM winner
