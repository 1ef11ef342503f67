SELECT id, age, birth_date,
       (2025 - year(birth_date) - if(month(birth_date) > 3, 1, 0))::INTEGER AS actual_age,
       age::BIGINT - actual_age AS gap
FROM customers
WHERE age <> actual_age
