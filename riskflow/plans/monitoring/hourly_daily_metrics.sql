WITH
-- include published_decisions
, firsts AS (
    SELECT *
    FROM published_decisions
    WHERE fraud_status IS NOT NULL AND processing_timestamp IS NOT NULL
    QUALIFY transaction_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY processing_timestamp, topic_partition, topic_offset
    )
),
periods AS (
    SELECT *, date_trunc(grain, processing_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period_start
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM firsts)
)
SELECT
    grain, period_start, fraud_status,
-- include tier_totals
FROM periods
GROUP BY grain, period_start, ROLLUP (fraud_status)
