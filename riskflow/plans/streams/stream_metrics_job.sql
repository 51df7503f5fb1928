WITH RECURSIVE
-- include raw_events
, inputs AS (SELECT *, 'rf_v1' AS model_version FROM scorable_events),
-- include forest_decisions
SELECT
    date_trunc('minute', broker_timestamp) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    fraud_status,
-- include tier_totals
FROM forest_decisions
WHERE window_end <= (SELECT max(broker_timestamp) FROM scorable_events) - INTERVAL 5 MINUTE
GROUP BY window_start, fraud_status
