WITH stripped AS (
    SELECT DISTINCT seq, name, string_split(column_list, ',') AS named,
           regexp_replace(COLUMNS(['age', 'sex', 'role', 'salary', 'birth_date']),
                          '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
    FROM import_rows
    WHERE target_table = 'employees'
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(age, '[+-]?[0-9]+')
                THEN try_cast(age AS INTEGER) END AS new_age,
           CASE WHEN sex IS NULL AND NOT list_contains(named, 'sex') THEN 'm'
                WHEN lower(sex) = 'm' THEN 'm'
                WHEN lower(sex) = 'f' THEN 'f'
                WHEN lower(sex) = 'o' THEN 'o' END AS new_sex,
           CASE WHEN role IS NULL AND NOT list_contains(named, 'role') THEN 'vendedor'
                WHEN lower(role) = 'vendedor' THEN 'vendedor'
                WHEN lower(role) = 'gerente' THEN 'gerente'
                WHEN lower(role) = 'ceo' THEN 'CEO' END AS new_role,
           CASE WHEN regexp_full_match(salary, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(round(try_cast(salary AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END
                    AS new_salary,
           CASE WHEN regexp_full_match(birth_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(birth_date AS DATE) END AS new_birth_date
    FROM stripped
), checked AS (
    SELECT *, concat_ws(',',
           CASE WHEN new_age IS NULL AND age IS NOT NULL THEN 'age' END,
           CASE WHEN new_birth_date IS NULL AND birth_date IS NOT NULL THEN 'birth_date' END,
           CASE WHEN length(name) > 100 THEN 'name' END,
           CASE WHEN new_role IS NULL THEN 'role' END,
           CASE WHEN new_salary IS NULL THEN 'salary' END,
           CASE WHEN new_sex IS NULL THEN 'sex' END) AS violations
    FROM typed
)
SELECT seq, violations,
       (SELECT coalesce(max(id), 0) FROM employees) + row_number() OVER (ORDER BY seq) AS id,
       name,
       new_age AS age,
       new_sex AS sex,
       new_role AS role,
       new_salary AS salary,
       new_birth_date AS birth_date
FROM checked
WHERE violations = ''
UNION ALL BY NAME
SELECT seq, violations FROM checked WHERE violations <> ''
