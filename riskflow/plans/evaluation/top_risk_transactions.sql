SELECT
    model_version,
    (trans_time AT TIME ZONE 'UTC')::DATE AS trans_day,
    (row_number() OVER (PARTITION BY model_version, trans_day ORDER BY probability[2] DESC, sample_id))::INTEGER
        AS risk_rank,
    sample_id, category, amt, is_fraud,
    probability[2] * 100 AS fraud_probability
FROM (SELECT DISTINCT * FROM holdout_predictions)
WHERE probability[2] BETWEEN 0 AND 1 AND NOT isnan(probability[2])
QUALIFY risk_rank <= 10
