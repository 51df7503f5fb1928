WITH
-- include export_records
SELECT
    file_name,
    fields[1]::BIGINT AS row_no,
    if(
        regexp_full_match(fields[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d\d/\d\d/\d{4} \d\d:\d\d'),
        try_strptime(fields[2], ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M']) AT TIME ZONE 'UTC',
        NULL
    ) AS trans_time,
    fields[3]::BIGINT AS cc_num,
    fields[4] AS merchant,
    fields[5] AS category,
    fields[6]::DOUBLE AS amt,
    fields[7] AS "first",
    fields[8] AS "last",
    fields[9] AS gender,
    fields[10] AS street,
    fields[11] AS city,
    fields[12] AS state,
    fields[13]::INTEGER AS zip,
    fields[14]::DOUBLE AS lat,
    fields[15]::DOUBLE AS long,
    fields[16]::INTEGER AS city_pop,
    fields[17] AS job,
    if(
        regexp_full_match(fields[18], '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'),
        try_strptime(fields[18], ['%Y-%m-%d', '%d/%m/%Y'])::DATE,
        NULL
    ) AS dob,
    fields[19] AS trans_num,
    fields[20]::BIGINT AS unix_time,
    fields[21]::DOUBLE AS merch_lat,
    fields[22]::DOUBLE AS merch_long,
    fields[23]::INTEGER AS is_fraud
FROM good_records
