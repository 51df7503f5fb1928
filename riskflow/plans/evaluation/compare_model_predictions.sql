WITH verdicts AS (
    SELECT DISTINCT * FROM holdout_predictions WHERE is_fraud IN (0, 1) AND prediction IN (0, 1)
)
SELECT
    a.model_version AS model_a, b.model_version AS model_b, a.is_fraud,
    a.prediction::INTEGER AS prediction_a, b.prediction::INTEGER AS prediction_b,
    count(*) AS sample_count,
    coalesce(sum(a.amt) FILTER (isfinite(a.amt)), 0) AS total_amount
FROM verdicts AS a JOIN verdicts AS b ON a.sample_id = b.sample_id AND a.model_version < b.model_version
GROUP BY ALL
