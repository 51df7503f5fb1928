WITH RECURSIVE
-- include scorable_payments
, inputs AS (SELECT *, 'rf_v1' AS model_version FROM scorable_payments WHERE is_fraud = 1),
-- include forest_decisions
, frauds AS (
    SELECT
        row_id, cc_num, amt, to_timestamp(unix_time) AS paid_at,
        row_id IN (SELECT row_id FROM forest_decisions WHERE recommended_action = 'BLOCK') AS is_blocked,
        paid_at::DATE - lag(paid_at::DATE) OVER (PARTITION BY cc_num ORDER BY unix_time, row_id) AS days_since
    FROM card_transactions
    WHERE is_fraud = 1 AND cc_num IS NOT NULL AND unix_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (days_since > 1) OVER (PARTITION BY cc_num ORDER BY paid_at, row_id) AS episode
    FROM frauds
),
marked AS (
    SELECT *, NOT bool_or(is_blocked) OVER (PARTITION BY cc_num, episode ORDER BY paid_at) AS is_missed
    FROM numbered
)
SELECT
    cc_num, min(paid_at) AS started_at, max(paid_at) AS ended_at, min(paid_at) FILTER (is_blocked) AS blocked_at,
    count(*) AS fraud_count,
    coalesce(sum(amt) FILTER (isfinite(amt)), 0) AS fraud_amount,
    count(*) FILTER (is_missed) AS missed_count,
    coalesce(sum(amt) FILTER (is_missed AND isfinite(amt)), 0) AS missed_amount
FROM marked
GROUP BY cc_num, episode
