WITH
-- include labelled_scores
, marked AS (
    SELECT *, score * 100 > threshold_pct AS alerts
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM labelled_scores)
)
SELECT
    model_version, threshold_pct,
    count(*) FILTER (alerts) AS alert_count,
    count(*) FILTER (alerts AND is_fraud = 1) AS tp,
    count(*) FILTER (alerts AND is_fraud = 0) AS fp,
    count(*) FILTER (NOT alerts AND is_fraud = 1) AS fn,
    tp / greatest(alert_count, 1) AS fraud_precision,
    tp / greatest(tp + fn, 1) AS fraud_recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS fraud_f1,
    coalesce(sum(amt) FILTER (NOT alerts AND is_fraud = 1 AND isfinite(amt)), 0) AS missed_amount
FROM marked
GROUP BY model_version, threshold_pct
