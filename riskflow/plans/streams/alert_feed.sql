WITH
-- include published_decisions
SELECT
    topic_partition, topic_offset, transaction_id, merchant, amt, fraud_probability, fraud_status, ml_prediction,
    recommended_action
FROM published_decisions
WHERE recommended_action IN ('BLOCK', 'HOLD_FOR_REVIEW')
