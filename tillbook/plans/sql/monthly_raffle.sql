WITH entrants AS (
    SELECT DISTINCT date_trunc('month', sale_date)::DATE AS month, customer_id,
           md5('42:' || strftime(sale_date, '%Y-%m') || ':' || customer_id) AS ticket
    FROM sale_headers
    WHERE sale_date IS NOT NULL AND customer_id IN (SELECT id FROM customers)
)
SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY ticket, customer_id))::INTEGER AS place,
       customer_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM special_customers) THEN 200 ELSE 100 END
           AS voucher
FROM entrants
QUALIFY place <= 3
