WITH
-- include labelled_scores
SELECT
    model_version, boundary_pct,
    CASE WHEN pct > boundary_pct THEN 'HIGH_RISK' WHEN pct > 40 THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END
        AS fraud_status,
    CASE
        WHEN pct > boundary_pct THEN 'BLOCK'
        WHEN pct > 60 THEN 'HOLD_FOR_REVIEW'
        WHEN pct > 30 THEN 'FLAG'
        ELSE 'APPROVE'
    END AS recommended_action,
    count(*) AS transaction_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    coalesce(sum(amt) FILTER (isfinite(amt)), 0) AS total_amount,
    coalesce(sum(amt) FILTER (isfinite(amt) AND is_fraud = 1), 0) AS fraud_amount
FROM (SELECT *, score * 100 AS pct, unnest([50, 70]) AS boundary_pct FROM labelled_scores)
GROUP BY ALL
