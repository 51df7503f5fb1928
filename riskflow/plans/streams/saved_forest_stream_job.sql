WITH RECURSIVE
-- include raw_events
, inputs AS (SELECT *, 'rf_v1' AS model_version FROM scorable_events),
-- include forest_decisions
SELECT
    topic_partition, topic_offset, transaction_id, merchant, category, amt, gender, state, lat, long, city_pop,
    "timestamp", ml_prediction, fraud_probability, fraud_probability AS fraud_score, fraud_status,
    recommended_action, model_version
FROM forest_decisions
