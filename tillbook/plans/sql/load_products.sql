WITH stripped AS (
    SELECT DISTINCT seq, name, description, string_split(column_list, ',') AS named,
           regexp_replace(COLUMNS(['type', 'price', 'stock']),
                          '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
    FROM import_rows
    WHERE target_table = 'products'
), typed AS (
    SELECT *,
           CASE WHEN type IS NULL AND NOT list_contains(named, 'type') THEN 'Peixe'
                WHEN lower(type) = 'peixe' THEN 'Peixe'
                WHEN lower(type) = 'planta' THEN 'Planta'
                WHEN lower(type) = 'acessorio' THEN 'Acessorio' END AS new_type,
           CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(round(try_cast(price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END
                    AS new_price,
           CASE WHEN regexp_full_match(stock, '[+-]?[0-9]+')
                THEN try_cast(stock AS INTEGER) END AS new_stock
    FROM stripped
), checked AS (
    SELECT *, concat_ws(',',
           CASE WHEN name IS NULL OR length(name) > 100 THEN 'name' END,
           CASE WHEN new_price IS NULL THEN 'price' END,
           CASE WHEN new_stock IS NULL THEN 'stock' END,
           CASE WHEN new_type IS NULL THEN 'type' END) AS violations
    FROM typed
)
SELECT seq, violations,
       (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY seq) AS id,
       name,
       new_type AS type,
       new_price AS price,
       new_stock AS stock,
       description
FROM checked
WHERE violations = ''
UNION ALL BY NAME
SELECT seq, violations FROM checked WHERE violations <> ''
