WITH sold AS (
    SELECT date_trunc('month', sale_date)::DATE AS month, type, product_id, name,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id JOIN products p ON p.id = i.product_id
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT month, type,
       (row_number() OVER (PARTITION BY month, type ORDER BY units DESC, product_id))::INTEGER
           AS place,
       product_id, name, units, revenue
FROM sold
QUALIFY place <= 3
