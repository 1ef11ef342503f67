WITH members AS (
    SELECT *, (SELECT min(seq) FROM cashback_updates u
               WHERE u.customer_id = s.customer_id AND u.cashback = 0) AS end_seq
    FROM special_customers s
), balances AS (
    SELECT id, customer_id, end_seq, NULL::BIGINT AS seq, cashback FROM members
    UNION
    SELECT id, customer_id, end_seq, seq, u.cashback
    FROM members JOIN cashback_updates u USING (customer_id)
    WHERE end_seq IS NULL OR seq < end_seq
), changes AS (
    SELECT * FROM balances
    QUALIFY seq IS NULL
         OR cashback IS DISTINCT FROM lag(cashback) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id, row_number() OVER history AS version, customer_id, cashback, seq AS from_seq,
       coalesce(lead(seq) OVER history, end_seq) AS to_seq,
       lead(seq) OVER history IS NULL AND end_seq IS NOT NULL AS removed
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY seq NULLS FIRST)
