WITH
-- include labelled_scores
, segments AS (
    SELECT
        model_version, is_fraud, prediction, score,
        unnest(['category', 'gender', 'state', 'day']) AS dimension,
        unnest([category, gender, state, strftime(trans_time AT TIME ZONE 'UTC', '%Y-%m-%d')]) AS segment
    FROM labelled_scores
    WHERE prediction IN (0, 1)
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_version, dimension, segment ORDER BY score)
            + (count(*) OVER (PARTITION BY model_version, dimension, segment, score) - 1) / 2 AS mean_rank
    FROM segments
)
SELECT
    model_version, dimension, segment,
    count(*) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (prediction = 1) AS alert_count,
    coalesce(avg(is_fraud) FILTER (prediction = 1), 0) AS fraud_precision,
    coalesce(avg(prediction) FILTER (is_fraud = 1), 0) AS fraud_recall,
    coalesce(avg(prediction) FILTER (is_fraud = 0), 0) AS false_positive_rate,
    (sum(is_fraud * mean_rank) - fraud_count * (fraud_count + 1) / 2)
        / nullif(fraud_count * (row_count - fraud_count), 0) AS auc_roc
FROM ranked
GROUP BY model_version, dimension, segment
