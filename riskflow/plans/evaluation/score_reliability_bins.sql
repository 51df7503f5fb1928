WITH
-- include labelled_scores
SELECT
    model_version,
    least(floor(score * 10), 9)::INTEGER AS bin_no,
    count(*) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    avg(score) AS mean_score,
    avg(is_fraud) AS fraud_rate,
    avg((score - is_fraud) ** 2) AS brier_score
FROM labelled_scores
GROUP BY ALL
