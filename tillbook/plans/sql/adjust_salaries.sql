WITH step0 AS (
    SELECT *, salary::DECIMAL(30, 2) AS pay FROM employees
), step1 AS (
    SELECT * REPLACE (
        if(lower(role) = 'vendedor'
               AND max(abs(round(pay * 1.05, 2))) OVER (PARTITION BY lower(role)) < 100000000,
           round(pay * 1.05, 2), pay)::DECIMAL(30, 2) AS pay)
    FROM step0
), step2 AS (
    SELECT * REPLACE (
        if(lower(role) = 'gerente'
               AND max(abs(round(pay * 0.975, 2))) OVER (PARTITION BY lower(role)) < 100000000,
           round(pay * 0.975, 2), pay)::DECIMAL(30, 2) AS pay)
    FROM step1
), step3 AS (
    SELECT * REPLACE (
        if(lower(role) = 'vendedor'
               AND max(abs(round(pay * 1.0325, 2))) OVER (PARTITION BY lower(role)) < 100000000,
           round(pay * 1.0325, 2), pay)::DECIMAL(30, 2) AS pay)
    FROM step2
), step4 AS (
    SELECT * REPLACE (
        if(lower(role) = 'caixa'
               AND max(abs(round(pay * 1.10, 2))) OVER (PARTITION BY lower(role)) < 100000000,
           round(pay * 1.10, 2), pay)::DECIMAL(30, 2) AS pay)
    FROM step3
)
SELECT id, name, age, sex, role, pay::DECIMAL(10, 2) AS salary, birth_date, s.salary AS old_salary
FROM step4 s
