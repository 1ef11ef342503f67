WITH stripped AS (
    SELECT DISTINCT seq, name,
           regexp_replace(COLUMNS(['age', 'birth_date', 'price', 'salary', 'stock']),
                          '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
    FROM import_rows
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(age, '[+-]?[0-9]+')
                THEN try_cast(age AS INTEGER) END AS new_age,
           CASE WHEN regexp_full_match(birth_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(birth_date AS DATE) END AS new_birth_date,
           CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(round(try_cast(price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END
                    AS new_price,
           CASE WHEN regexp_full_match(salary, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(round(try_cast(salary AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END
                    AS new_salary,
           CASE WHEN regexp_full_match(stock, '[+-]?[0-9]+')
                THEN try_cast(stock AS INTEGER) END AS new_stock
    FROM stripped
)
SELECT seq, new_age AS age, new_birth_date AS birth_date, new_price AS price,
       new_salary AS salary, new_stock AS stock,
       concat_ws(',',
           CASE WHEN t.age IS NOT NULL AND new_age IS NULL THEN 'age' END,
           CASE WHEN t.birth_date IS NOT NULL AND new_birth_date IS NULL THEN 'birth_date' END,
           CASE WHEN length(name) > 100 THEN 'name' END,
           CASE WHEN t.price IS NOT NULL AND new_price IS NULL THEN 'price' END,
           CASE WHEN t.salary IS NOT NULL AND new_salary IS NULL THEN 'salary' END,
           CASE WHEN t.stock IS NOT NULL AND new_stock IS NULL THEN 'stock' END) AS violations
FROM typed t
