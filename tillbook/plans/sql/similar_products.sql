WITH buyers AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT customer_id, product_id
          FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
          WHERE customer_id IS NOT NULL)
    QUALIFY n >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) * 10 >= (a.n + b.n - count(*)) * 3
