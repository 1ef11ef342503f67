WITH required(target_table, column_name) AS (
    VALUES ('customers', 'name'), ('customers', 'sex'), ('customers', 'age'),
           ('products', 'name'), ('products', 'type'), ('products', 'price'), ('products', 'stock'),
           ('employees', 'sex'), ('employees', 'role'), ('employees', 'salary')
)
SELECT DISTINCT seq, column_name, target_table,
       NOT list_contains(string_split(column_list, ','), column_name) AS omitted
FROM import_rows JOIN required USING (target_table)
WHERE CASE column_name WHEN 'name' THEN name WHEN 'sex' THEN sex WHEN 'age' THEN age
                       WHEN 'type' THEN type WHEN 'price' THEN price WHEN 'stock' THEN stock
                       WHEN 'role' THEN role WHEN 'salary' THEN salary END IS NULL
  AND NOT (omitted AND column_name IN ('sex', 'type', 'role'))
