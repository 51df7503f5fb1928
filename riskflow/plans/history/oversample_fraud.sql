WITH labelled AS (
    SELECT *, if(is_fraud = 1, greatest(1, sum(1 - is_fraud) OVER () // sum(is_fraud) OVER ()), 1) AS copies
    FROM card_transactions
    WHERE is_fraud IN (0, 1)
)
SELECT row_id, unnest(generate_series(1, copies::BIGINT)) AS copy_no, is_fraud, category, amt
FROM labelled
