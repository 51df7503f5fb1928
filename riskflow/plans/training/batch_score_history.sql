WITH RECURSIVE
-- include scorable_payments
, inputs AS (SELECT *, 'rf_v1' AS model_version FROM scorable_payments),
-- include forest_decisions
SELECT
    row_id, trans_num, make_timestamp(unix_time * 1000000)::DATE AS trans_day, amt,
    fraud_probability, ml_prediction, fraud_status, recommended_action
FROM forest_decisions
