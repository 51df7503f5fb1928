WITH
-- include published_decisions
, counted AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTE, broker_timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM published_decisions
    WHERE merchant IS NOT NULL AND recommended_action IS NOT NULL
)
SELECT
    window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    merchant,
    count(*) AS transaction_count,
    count(*) FILTER (recommended_action = 'BLOCK') AS blocked_count,
    blocked_count / transaction_count AS blocked_share,
    coalesce(sum(amt) FILTER (recommended_action = 'BLOCK' AND isfinite(amt)), 0) AS blocked_amount
FROM counted
WHERE window_end <= (SELECT max(broker_timestamp) FROM counted) - INTERVAL 5 MINUTE
GROUP BY window_start, merchant
HAVING blocked_count >= 3
