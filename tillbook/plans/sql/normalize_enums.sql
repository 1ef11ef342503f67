WITH domains(target_table, column_name, members) AS (
    VALUES ('customers', 'sex', ['M', 'F']),
           ('products', 'type', ['Peixe', 'Planta', 'Acessorio']),
           ('employees', 'sex', ['m', 'f', 'o']),
           ('employees', 'role', ['vendedor', 'gerente', 'CEO'])
), given AS (
    SELECT DISTINCT seq, target_table, column_name, members[1] AS first_member,
           CASE column_name WHEN 'sex' THEN sex WHEN 'type' THEN type ELSE role END AS raw_value,
           list_contains(string_split(column_list, ','), column_name) AS named
    FROM import_rows JOIN domains USING (target_table)
), spellings AS (
    SELECT target_table, column_name, unnest(members) AS member FROM domains
)
SELECT seq, g.column_name, raw_value,
       CASE WHEN raw_value IS NULL AND NOT named THEN first_member ELSE member END AS clean_value,
       CASE WHEN raw_value IS NULL THEN if(named, 'missing', 'defaulted')
            WHEN member IS NULL THEN 'unknown'
            WHEN member = raw_value THEN 'exact'
            ELSE 'respelled' END AS outcome
FROM given g
LEFT JOIN spellings s
       ON s.target_table = g.target_table AND s.column_name = g.column_name
      AND lower(member) = lower(regexp_replace(raw_value,
                                '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'))
