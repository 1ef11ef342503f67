WITH stripped AS (
    SELECT DISTINCT seq,
           regexp_replace(COLUMNS(['employee_id', 'customer_id', 'sale_date']),
                          '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
    FROM sale_requests
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(employee_id, '[+-]?[0-9]+')
                THEN try_cast(employee_id AS BIGINT) END AS seller,
           CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+')
                THEN try_cast(customer_id AS BIGINT) END AS buyer,
           CASE WHEN regexp_full_match(sale_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(sale_date AS DATE) END AS sold_on
    FROM stripped
), decided AS (
    SELECT t.*,
           CASE WHEN e.id IS NULL THEN 'unknown_employee'
                WHEN customer_id IS NOT NULL AND buyer IS NULL THEN 'bad_customer'
                WHEN sale_date IS NOT NULL AND sold_on IS NULL THEN 'bad_date'
                WHEN buyer IS NOT NULL AND c.id IS NULL THEN 'unknown_customer'
                ELSE 'accepted' END AS status
    FROM typed t
    LEFT JOIN employees e ON e.id = t.seller
    LEFT JOIN customers c ON c.id = t.buyer
)
SELECT seq, status,
       (SELECT coalesce(max(id), 0) FROM sale_headers) + row_number() OVER (ORDER BY seq) AS id,
       buyer AS customer_id, seller AS seller_id, sold_on AS sale_date
FROM decided
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT seq, status FROM decided WHERE status <> 'accepted'
