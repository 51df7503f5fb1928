WITH
-- include raw_events
SELECT
    topic_partition, topic_offset, merchant,
    count(*) OVER last_hour AS count_1h,
    coalesce(sum(amt) OVER last_hour, 0) AS amount_1h
FROM raw_events
WHERE merchant IS NOT NULL AND isfinite(amt)
WINDOW last_hour AS (
    PARTITION BY merchant ORDER BY epoch_us(broker_timestamp) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
)
