SELECT
    sample_id, model_version,
    CASE prediction WHEN 1 THEN 1 WHEN 0 THEN 0 END AS ml_prediction,
    probability[2] * 100 AS fraud_probability,
    fraud_probability AS fraud_score,
    CASE
        WHEN ml_prediction = 1 THEN 'HIGH_RISK'
        WHEN fraud_probability > 40 THEN 'MEDIUM_RISK'
        ELSE 'LOW_RISK'
    END AS fraud_status,
    CASE
        WHEN ml_prediction = 1 THEN 'BLOCK'
        WHEN fraud_probability > 60 THEN 'HOLD_FOR_REVIEW'
        WHEN fraud_probability > 30 THEN 'FLAG'
        ELSE 'APPROVE'
    END AS recommended_action
FROM holdout_predictions
