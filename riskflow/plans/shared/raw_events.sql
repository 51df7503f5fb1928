-- Each raw message's declared fields, and the messages that a model can score.
raw_texts AS MATERIALIZED (SELECT *, try(decode(value)) AS body FROM raw_messages),
raw_objects AS MATERIALIZED (
    SELECT * REPLACE (if(try(json_type(body)) = 'OBJECT', body, NULL) AS body) FROM raw_texts
),
raw_events AS (
    SELECT
        *,
        body ->> 'transaction_id' AS transaction_id,
        body ->> 'trans_date_trans_time' AS trans_date_trans_time,
        body ->> 'merchant' AS merchant,
        body ->> 'category' AS category,
        try_cast(replace((body -> 'amt')::VARCHAR, '"NaN"', 'NaN') AS DOUBLE) AS amt,
        body ->> 'first' AS "first",
        body ->> 'last' AS "last",
        body ->> 'gender' AS gender,
        body ->> 'street' AS street,
        body ->> 'city' AS city,
        body ->> 'state' AS state,
        if(json_type(body, 'zip') LIKE '%INT', try_cast(body ->> 'zip' AS INTEGER), NULL) AS zip,
        try_cast(replace((body -> 'lat')::VARCHAR, '"NaN"', 'NaN') AS DOUBLE) AS lat,
        try_cast(replace((body -> 'long')::VARCHAR, '"NaN"', 'NaN') AS DOUBLE) AS long,
        if(json_type(body, 'city_pop') LIKE '%INT', try_cast(body ->> 'city_pop' AS INTEGER), NULL) AS city_pop,
        body ->> 'job' AS job,
        body ->> 'dob' AS dob,
        body ->> 'trans_num' AS trans_num,
        body ->> 'timestamp' AS "timestamp",
        body ->> 'server_timestamp' AS server_timestamp
    FROM raw_objects
),
scorable_events AS (
    SELECT * FROM raw_events WHERE isfinite(amt) AND isfinite(lat) AND isfinite(long) AND city_pop IS NOT NULL
)
