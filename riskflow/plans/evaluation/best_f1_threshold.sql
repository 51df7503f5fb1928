WITH
-- include labelled_scores
,
-- include curves
SELECT
    model_version, score AS best_threshold, tp, fp, fraud_count - tp AS fn,
    tp / (tp + fp) AS fraud_precision,
    tp / greatest(fraud_count, 1) AS fraud_recall,
    2 * tp / (2 * tp + fp + fn) AS fraud_f1
FROM curve_points
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY fraud_f1 DESC, score DESC) = 1
