WITH lines AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM sale_items i JOIN sale_headers h ON h.id = i.sale_id
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, sale_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS n_active, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue
FROM lines JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
