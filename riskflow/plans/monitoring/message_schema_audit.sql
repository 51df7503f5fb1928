WITH
-- include raw_events
, declared AS (
    SELECT unnest(string_split(
        'transaction_id,trans_date_trans_time,merchant,category,amt,first,last,gender,street,city,state,zip,'
        || 'lat,long,city_pop,job,dob,trans_num,timestamp,server_timestamp', ','
    )) AS field_name
),
seen AS (
    SELECT field_name, CASE
        WHEN json_type(body, '/' || field_name) = 'NULL' THEN 'null'
        WHEN CASE field_name
            WHEN 'amt' THEN amt WHEN 'lat' THEN lat WHEN 'long' THEN long
            WHEN 'zip' THEN zip WHEN 'city_pop' THEN city_pop ELSE 0
        END IS NULL THEN 'wrong'
        ELSE 'valid'
    END AS finding
    FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS field_name FROM raw_events)
)
SELECT
    field_name,
    bool_or(declared.field_name IS NOT NULL) AS is_declared,
    (SELECT count(body) FROM raw_events) - count(finding) AS absent_count,
    count(*) FILTER (finding = 'null') AS null_count,
    count(*) FILTER (finding = 'wrong') AS wrong_type_count,
    count(*) FILTER (finding = 'valid') AS valid_count
FROM declared FULL JOIN seen USING (field_name)
GROUP BY field_name
