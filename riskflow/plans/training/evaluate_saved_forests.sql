WITH RECURSIVE
-- include scorable_payments
, inputs AS (
    SELECT *, unnest((SELECT list(DISTINCT model_version) FROM forest_nodes)) AS model_version
    FROM scorable_payments
    WHERE is_fraud IN (0, 1)
),
-- include forest_decisions
, labelled_scores AS (SELECT model_version, is_fraud, round(score, 9) AS score FROM forest_decisions),
-- include curves
SELECT
    model_version,
    count(*) FILTER (is_fraud = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (is_fraud = 0 AND score > 0.5) AS fp,
    count(*) FILTER (is_fraud = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (is_fraud = 1 AND score > 0.5) AS tp,
    (tn + tp) / greatest(count(score), 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS fraud_precision,
    tp / greatest(tp + fn, 1) AS fraud_recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS fraud_f1,
    auc_roc, auc_pr
FROM (SELECT DISTINCT model_version FROM forest_nodes)
LEFT JOIN labelled_scores USING (model_version)
LEFT JOIN curve_areas USING (model_version)
GROUP BY model_version, auc_roc, auc_pr
