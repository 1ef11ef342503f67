WITH stripped AS (
    SELECT DISTINCT seq,
           regexp_replace(COLUMNS(['employee_id', 'customer_id', 'product_id', 'sale_date']),
                          '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
    FROM sale_requests
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(employee_id, '[+-]?[0-9]+')
                THEN try_cast(employee_id AS BIGINT) END AS seller,
           CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+')
                THEN try_cast(customer_id AS BIGINT) END AS buyer,
           CASE WHEN regexp_full_match(product_id, '[+-]?[0-9]+')
                THEN try_cast(product_id AS BIGINT) END AS product,
           CASE WHEN regexp_full_match(sale_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(sale_date AS DATE) END AS sold_on
    FROM stripped
), checked AS (
    SELECT t.*, price, stock,
           CASE WHEN e.id IS NULL THEN 'unknown_employee'
                WHEN sale_date IS NOT NULL AND sold_on IS NULL THEN 'bad_date'
                WHEN customer_id IS NOT NULL AND c.id IS NULL THEN 'unknown_customer'
                WHEN p.id IS NULL THEN 'unknown_product' END AS invalid
    FROM typed t
    LEFT JOIN employees e ON e.id = t.seller
    LEFT JOIN customers c ON c.id = t.buyer
    LEFT JOIN products p ON p.id = t.product
), decided AS (
    SELECT *, coalesce(invalid, if(remaining < 0, 'out_of_stock', 'sold')) AS status
    FROM (SELECT *, stock - row_number() OVER (PARTITION BY product, invalid ORDER BY seq) AS remaining
          FROM checked)
)
SELECT seq, status,
       (SELECT coalesce(max(id), 0) FROM sale_headers) + row_number() OVER (ORDER BY seq) AS sale_id,
       seller AS seller_id, buyer AS customer_id, sold_on AS sale_date, product AS product_id,
       price AS unit_price, remaining::INTEGER AS stock_after
FROM decided
WHERE status = 'sold'
UNION ALL BY NAME
SELECT seq, status FROM decided WHERE status <> 'sold'
