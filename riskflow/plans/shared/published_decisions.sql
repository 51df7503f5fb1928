-- The fields of each scored message.
scored_texts AS MATERIALIZED (SELECT *, try(decode(value)) AS body FROM scored_messages),
scored_objects AS MATERIALIZED (
    SELECT * REPLACE (if(try(json_type(body)) = 'OBJECT', body, NULL) AS body) FROM scored_texts
),
published_decisions AS (
    SELECT
        *,
        body ->> 'transaction_id' AS transaction_id,
        body ->> 'merchant' AS merchant,
        try_cast(replace((body -> 'amt')::VARCHAR, '"NaN"', 'NaN') AS DOUBLE) AS amt,
        try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) AS event_time,
        if(json_type(body, 'ml_prediction') LIKE '%INT', try_cast(body ->> 'ml_prediction' AS INTEGER), NULL)
            AS ml_prediction,
        try_cast(replace((body -> 'fraud_probability')::VARCHAR, '"NaN"', 'NaN') AS DOUBLE) AS fraud_probability,
        body ->> 'fraud_status' AS fraud_status,
        body ->> 'recommended_action' AS recommended_action,
        body ->> 'model_version' AS model_version,
        try_cast(body ->> 'processing_timestamp' AS TIMESTAMPTZ) AS processing_timestamp
    FROM scored_objects
)
