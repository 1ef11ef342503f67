WITH stripped AS (
    SELECT DISTINCT seq, name, string_split(column_list, ',') AS named,
           regexp_replace(COLUMNS(['sex', 'age', 'birth_date']),
                          '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
    FROM import_rows
    WHERE target_table = 'customers'
), typed AS (
    SELECT *,
           CASE WHEN sex IS NULL AND NOT list_contains(named, 'sex') THEN 'M'
                WHEN lower(sex) = 'm' THEN 'M'
                WHEN lower(sex) = 'f' THEN 'F' END AS new_sex,
           CASE WHEN regexp_full_match(age, '[+-]?[0-9]+')
                THEN try_cast(age AS INTEGER) END AS new_age,
           CASE WHEN regexp_full_match(birth_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(birth_date AS DATE) END AS new_birth_date
    FROM stripped
), checked AS (
    SELECT *, concat_ws(',',
           CASE WHEN new_age IS NULL THEN 'age' END,
           CASE WHEN new_birth_date IS NULL AND birth_date IS NOT NULL THEN 'birth_date' END,
           CASE WHEN name IS NULL OR length(name) > 100 THEN 'name' END,
           CASE WHEN new_sex IS NULL THEN 'sex' END) AS violations
    FROM typed
)
SELECT seq, violations,
       (SELECT coalesce(max(id), 0) FROM customers) + row_number() OVER (ORDER BY seq) AS id,
       name,
       new_sex AS sex,
       new_age AS age,
       new_birth_date AS birth_date
FROM checked
WHERE violations = ''
UNION ALL BY NAME
SELECT seq, violations FROM checked WHERE violations <> ''
