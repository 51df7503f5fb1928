WITH
-- include labelled_scores
, outcomes AS (
    SELECT
        model_version, threshold_pct,
        count(*) FILTER (score * 100 > threshold_pct) AS alert_count,
        count(*) FILTER (score * 100 > threshold_pct AND is_fraud = 1) / greatest(sum(is_fraud), 1) AS fraud_recall,
        coalesce(sum(amt) FILTER (score * 100 <= threshold_pct AND is_fraud = 1 AND isfinite(amt)), 0) AS missed_amount
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM labelled_scores)
    GROUP BY model_version, threshold_pct
)
SELECT
    model_version, alert_cost, threshold_pct, alert_count, fraud_recall, missed_amount,
    alert_cost * alert_count + missed_amount AS total_cost
FROM (SELECT *, unnest([1, 5, 25])::DOUBLE AS alert_cost FROM outcomes)
QUALIFY row_number() OVER (PARTITION BY model_version, alert_cost ORDER BY round(total_cost, 2), threshold_pct DESC) = 1
