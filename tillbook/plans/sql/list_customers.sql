SELECT id, name, sex, age, birth_date FROM customers
