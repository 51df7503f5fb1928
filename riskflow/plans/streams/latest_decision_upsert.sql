WITH
-- include published_decisions
SELECT
    transaction_id, amt, fraud_probability, fraud_status, recommended_action, model_version, processing_timestamp,
    count(*) OVER (PARTITION BY transaction_id) AS message_count
FROM published_decisions
WHERE transaction_id IS NOT NULL AND recommended_action IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY processing_timestamp DESC NULLS LAST, broker_timestamp DESC, topic_partition DESC, topic_offset DESC
)
