WITH
-- include published_decisions
SELECT session_id, topic_partition, topic_offset, viewer, transaction_id, fraud_probability, recommended_action
FROM published_decisions JOIN viewer_sessions
    ON connected_at <= broker_timestamp AND (disconnected_at IS NULL OR broker_timestamp < disconnected_at)
WHERE body IS NOT NULL
