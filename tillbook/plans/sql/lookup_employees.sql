WITH stripped AS (
    SELECT feed, seq,
           regexp_replace(COLUMNS(['employee_id']),
                          '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
    FROM (SELECT 'product_requests' AS feed, seq, employee_id FROM product_requests
          UNION
          SELECT 'sale_requests', seq, employee_id FROM sale_requests)
), typed AS (
    SELECT feed, seq,
           CASE WHEN regexp_full_match(employee_id, '[+-]?[0-9]+')
                THEN try_cast(employee_id AS BIGINT) END AS employee_id
    FROM stripped
)
SELECT feed, seq, employee_id, e.id IS NOT NULL AS found, name, upper(role) AS role_upper,
       e.id IS NOT NULL AND (feed = 'sale_requests' OR role IN ('gerente', 'CEO')) AS allowed
FROM typed LEFT JOIN employees e ON e.id = employee_id
