SELECT id AS customer_id FROM customers ORDER BY md5('42:' || id), id LIMIT 1
