WITH dated AS (
    SELECT
        row_id,
        if(
            regexp_full_match(trans_date_trans_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d\d/\d\d/\d{4} \d\d:\d\d'),
            try_strptime(trans_date_trans_time, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M']),
            NULL
        ) AS paid,
        if(
            regexp_full_match(dob, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'),
            try_strptime(dob, ['%Y-%m-%d', '%d/%m/%Y'])::DATE,
            NULL
        ) AS birth_date
    FROM card_transactions
)
SELECT
    row_id,
    paid AT TIME ZONE 'UTC' AS trans_time,
    birth_date,
    hour(paid)::INTEGER AS hour_of_day,
    (dayofweek(paid) + 1)::INTEGER AS day_of_week,
    if(birth_date <= paid, year(age(paid, birth_date::TIMESTAMP)), NULL)::INTEGER AS age_years
FROM dated
