-- The first scorable decision message of each transaction that has a current label.
WITH
-- include published_decisions
,
-- include current_labels
, scorable AS (
    SELECT * FROM published_decisions
    WHERE isfinite(amt) AND json_type(body, 'city_pop') LIKE '%INT'
        AND isfinite(try_cast((body -> 'lat')::VARCHAR AS DOUBLE) + try_cast((body -> 'long')::VARCHAR AS DOUBLE))
)
SELECT transaction_id, is_fraud, broker_timestamp
FROM scorable JOIN current_labels USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY broker_timestamp, topic_partition, topic_offset) = 1
