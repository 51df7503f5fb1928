WITH RECURSIVE
-- include raw_events
, inputs AS (
    SELECT *, if(broker_timestamp < TIMESTAMPTZ '2024-08-02 00:00:00+00', 'rf_v1', 'rf_v2') AS model_version
    FROM scorable_events
),
-- include forest_decisions
SELECT topic_partition, topic_offset, transaction_id, model_version, fraud_probability, recommended_action
FROM forest_decisions
