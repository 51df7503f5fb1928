WITH classes AS (
    SELECT
        model_version, class_no,
        count(*) AS row_count,
        avg((is_fraud = prediction)::INTEGER) AS accuracy,
        avg((is_fraud = class_no)::INTEGER) AS share,
        coalesce(avg((is_fraud = class_no)::INTEGER) FILTER (prediction = class_no), 0) AS class_precision,
        coalesce(avg((prediction = class_no)::INTEGER) FILTER (is_fraud = class_no), 0) AS class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
    FROM (SELECT *, unnest([0, 1]) AS class_no FROM holdout_predictions)
    WHERE is_fraud IN (0, 1) AND prediction IN (0, 1)
    GROUP BY model_version, class_no
)
SELECT
    model_version, row_count, accuracy,
    sum(share * class_precision) AS weighted_precision,
    sum(share * class_recall) AS weighted_recall,
    sum(share * class_f1) AS weighted_f1,
    sum(class_no * class_precision) AS fraud_precision,
    sum(class_no * class_recall) AS fraud_recall,
    sum(class_no * class_f1) AS fraud_f1
FROM classes
GROUP BY model_version, row_count, accuracy
