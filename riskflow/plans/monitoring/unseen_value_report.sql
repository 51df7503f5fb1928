WITH
-- include raw_events
,
-- include value_ranks
, live AS (
    SELECT
        unnest(['category', 'gender', 'state']) AS feature,
        unnest([category, gender, state]) AS text_value,
        broker_timestamp
    FROM scorable_events
)
SELECT
    feature, text_value,
    count(*) AS message_count,
    count(*) / (SELECT count(*) FROM scorable_events) AS message_share,
    min(broker_timestamp) AS first_seen,
    max(broker_timestamp) AS last_seen
FROM live ANTI JOIN (SELECT column_name AS feature, text_value FROM value_ranks) USING (feature, text_value)
WHERE text_value IS NOT NULL
GROUP BY feature, text_value
