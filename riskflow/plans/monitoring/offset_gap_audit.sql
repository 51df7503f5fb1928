SELECT
    topic, topic_partition,
    lag(topic_offset) OVER log + 1 AS first_missing,
    topic_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    lag(broker_timestamp) OVER log AS last_seen_at,
    broker_timestamp AS resumed_at
FROM (SELECT 'raw' AS topic, * FROM raw_messages UNION ALL SELECT 'scored', * FROM scored_messages)
WINDOW log AS (PARTITION BY topic, topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0
