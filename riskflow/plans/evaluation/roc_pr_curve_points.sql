WITH
-- include labelled_scores
,
-- include curves
SELECT
    model_version, score, tp, fp,
    tp / (tp + fp) AS fraud_precision,
    tp / greatest(fraud_count, 1) AS fraud_recall,
    fp / greatest(legit_count, 1) AS false_positive_rate
FROM curve_points
