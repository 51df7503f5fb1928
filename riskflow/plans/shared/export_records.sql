-- Each data line's fields, the first number field that does not fit, and the good records.
export_columns AS (
    SELECT
        unnest(string_split(
            '_c0,trans_date_trans_time,cc_num,merchant,category,amt,first,last,gender,street,city,state,'
            || 'zip,lat,long,city_pop,job,dob,trans_num,unix_time,merch_lat,merch_long,is_fraud', ','
        )) AS column_name,
        unnest(range(1, 24)) AS field_no
),
data_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(
            if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), ''
        )
    ) AS fields
    FROM export_lines
    WHERE line <> ''
        AND '_c0' || line <> (SELECT string_agg(column_name, ',' ORDER BY field_no) FROM export_columns)
),
field_values AS (
    SELECT
        line_id, file_name, column_name, field_no, fields[field_no] AS field,
        regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INTEGER) IS NOT NULL AS is_int,
        regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') AS is_double
    FROM data_lines JOIN export_columns ON field_no <= len(fields)
    WHERE len(fields) = 23
),
bad_numbers AS (
    SELECT line_id, arg_min(column_name, field_no) AS bad_column
    FROM field_values
    WHERE field IS NOT NULL AND NOT CASE
        WHEN column_name IN ('zip', 'city_pop', 'is_fraud') THEN is_int
        WHEN column_name IN ('_c0', 'cc_num', 'unix_time') THEN is_bigint
        WHEN column_name IN ('amt', 'lat', 'long', 'merch_lat', 'merch_long') THEN is_double
        ELSE true
    END
    GROUP BY line_id
),
good_records AS (
    SELECT * FROM data_lines ANTI JOIN bad_numbers USING (line_id) WHERE len(fields) = 23
)
