WITH RECURSIVE
-- include raw_events
, inputs AS (SELECT *, unnest(['rf_v1', 'rf_v2']) AS model_version FROM scorable_events),
-- include forest_decisions
SELECT
    serving.recommended_action AS serving_action,
    candidate.recommended_action AS candidate_action,
    count(*) AS transaction_count,
    sum(serving.amt) AS total_amount,
    avg(candidate.fraud_probability - serving.fraud_probability) AS mean_shift_points
FROM forest_decisions AS serving JOIN forest_decisions AS candidate USING (topic_partition, topic_offset)
WHERE serving.model_version = 'rf_v1' AND candidate.model_version = 'rf_v2'
GROUP BY serving_action, candidate_action
