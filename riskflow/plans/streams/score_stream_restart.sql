WITH RECURSIVE
-- include raw_events
, inputs AS (SELECT *, 'rf_v1' AS model_version FROM scorable_events),
-- include forest_decisions
SELECT topic_partition, topic_offset, transaction_id, amt, fraud_probability, recommended_action
FROM forest_decisions
