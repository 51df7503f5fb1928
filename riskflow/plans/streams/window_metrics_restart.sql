WITH
-- include published_decisions
, counted AS (SELECT * FROM published_decisions WHERE fraud_status IS NOT NULL)
SELECT
    date_trunc('minute', broker_timestamp) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    fraud_status,
-- include tier_totals
FROM counted
WHERE window_end <= (SELECT max(broker_timestamp) FROM counted) - INTERVAL 5 MINUTE
GROUP BY window_start, fraud_status
