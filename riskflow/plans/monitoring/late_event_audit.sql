WITH
-- include raw_events
, timed AS (
    SELECT
        topic_partition, topic_offset, broker_timestamp,
        try_cast("timestamp" AS TIMESTAMPTZ) AS event_time,
        if(event_time <= broker_timestamp, epoch_us(event_time), NULL) AS sent
    FROM raw_events
),
lagged AS (
    SELECT *, max(sent) OVER (PARTITION BY topic_partition ORDER BY topic_offset) - sent AS lag_us FROM timed
)
SELECT
    topic_partition,
    count(*) AS message_count,
    count(*) FILTER (event_time IS NULL) AS untimed_count,
    count(*) FILTER (event_time > broker_timestamp) AS ahead_count,
    count(*) FILTER (lag_us > 0) AS out_of_order_count,
    count(*) FILTER (lag_us > 300000000) AS late_count,
    max(lag_us) // 1000 AS max_lag_ms
FROM lagged
GROUP BY topic_partition
