-- Per closed minute and tier, the messages that must count and those that may, with the totals of all.
WITH
-- include published_decisions
, timed AS (
    SELECT
        fraud_status, amt, ml_prediction, least(event_time, broker_timestamp) AS time,
        time < max(time) OVER (ORDER BY broker_timestamp) - INTERVAL 5 MINUTE AS is_late
    FROM published_decisions
    WHERE fraud_status IS NOT NULL
)
SELECT
    date_trunc('minute', time) AS window_start, fraud_status,
    count(*) FILTER (NOT is_late) AS on_time_count, count(*) AS message_count,
    count(*) FILTER (ml_prediction = 1) AS predicted_fraud_count, sum(amt) FILTER (isfinite(amt)) AS total_amount
FROM timed
WHERE window_start <= (SELECT max(time) FROM timed) - INTERVAL 6 MINUTE
GROUP BY ALL
