WITH
-- include published_decisions
SELECT
    fraud_status,
-- include tier_totals
FROM published_decisions
WHERE fraud_status IS NOT NULL
GROUP BY fraud_status
