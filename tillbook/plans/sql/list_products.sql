SELECT id, description, stock, price FROM products
