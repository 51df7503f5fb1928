WITH
-- include raw_events
SELECT topic_partition, topic_offset, broker_timestamp, transaction_id, merchant, amt
FROM scorable_events
QUALIFY transaction_id IS NULL
    OR row_number() OVER (PARTITION BY transaction_id ORDER BY broker_timestamp, topic_partition, topic_offset) = 1
