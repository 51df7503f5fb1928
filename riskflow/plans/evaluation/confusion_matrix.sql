WITH cells AS (
    SELECT *, unnest([0, 0, 1, 1]) AS actual_label, unnest([0, 1, 0, 1]) AS predicted_label
    FROM holdout_predictions
    WHERE is_fraud IN (0, 1) AND prediction IN (0, 1)
)
SELECT
    model_version, actual_label, predicted_label,
    count(*) FILTER (is_fraud = actual_label AND prediction = predicted_label) AS row_count,
    row_count / greatest(count(*) FILTER (is_fraud = actual_label), 1) AS share_of_actual,
    row_count / count(*) AS share_of_total
FROM cells
GROUP BY model_version, actual_label, predicted_label
