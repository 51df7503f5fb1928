WITH
-- include published_decisions
SELECT
    date_trunc('minute', processing_timestamp) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    fraud_status,
-- include tier_totals
FROM published_decisions
WHERE fraud_status IS NOT NULL AND processing_timestamp IS NOT NULL
GROUP BY window_start, fraud_status
