WITH segments AS (
    SELECT
        unnest(['category', 'gender', 'state', 'merchant']) AS dimension,
        unnest([category, gender, state, merchant]) AS segment,
        is_fraud, amt
    FROM card_transactions
    WHERE is_fraud IN (0, 1)
)
SELECT
    dimension, segment,
    count(*) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    avg(is_fraud) AS fraud_rate,
    avg(is_fraud) / (SELECT nullif(avg(is_fraud), 0) FROM segments) AS lift,
    coalesce(sum(amt) FILTER (is_fraud = 1 AND isfinite(amt)), 0) AS fraud_amount
FROM segments
GROUP BY dimension, segment
