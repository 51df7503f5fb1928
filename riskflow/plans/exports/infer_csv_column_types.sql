WITH
-- include export_records
, inferred AS (
    SELECT
        file_name, column_name, count(field) AS value_count,
        CASE count(field)
            WHEN 0 THEN 'string'
            WHEN count(*) FILTER (is_int) THEN 'int'
            WHEN count(*) FILTER (is_bigint) THEN 'bigint'
            WHEN count(*) FILTER (is_double) THEN 'double'
            WHEN count(*) FILTER (strftime(try_cast(field AS DATE), '%Y-%m-%d') = field) THEN 'date'
            WHEN count(*) FILTER (strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field)
                THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type
    FROM field_values
    GROUP BY file_name, column_name
)
SELECT *, inferred_type = 'string' AND column_name IN (
    'trans_date_trans_time', 'category', 'amt', 'gender', 'state', 'lat', 'long', 'city_pop', 'dob', 'is_fraud'
) AS becomes_categorical
FROM inferred
