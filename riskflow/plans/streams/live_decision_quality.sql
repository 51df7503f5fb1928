WITH
-- include published_decisions
,
-- include current_labels
, first_decisions AS (
    SELECT transaction_id, model_version, ml_prediction, processing_timestamp::DATE AS decision_day
    FROM published_decisions
    WHERE transaction_id IS NOT NULL AND processing_timestamp IS NOT NULL AND ml_prediction IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, model_version ORDER BY processing_timestamp, topic_partition, topic_offset
    ) = 1
)
SELECT
    decision_day, model_version,
    count(*) AS decision_count,
    count(*) FILTER (is_fraud IS NULL) AS unlabelled_count,
    count(*) FILTER (is_fraud = 0 AND ml_prediction = 0) AS tn,
    count(*) FILTER (is_fraud = 0 AND ml_prediction = 1) AS fp,
    count(*) FILTER (is_fraud = 1 AND ml_prediction = 0) AS fn,
    count(*) FILTER (is_fraud = 1 AND ml_prediction = 1) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS fraud_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS fraud_recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS fraud_f1
FROM first_decisions LEFT JOIN current_labels USING (transaction_id)
GROUP BY decision_day, model_version
