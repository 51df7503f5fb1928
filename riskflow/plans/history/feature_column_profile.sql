WITH kept AS (
    SELECT trans_date_trans_time, category, amt, gender, state, lat, long, city_pop, dob, is_fraud
    FROM card_transactions
),
counts AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM kept) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
),
types AS (
    UNPIVOT (SELECT typeof(any_value(COLUMNS(*))) FROM kept) ON COLUMNS(*) INTO NAME column_name VALUE stored_as
)
SELECT
    column_name,
    CASE stored_as WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
    CASE WHEN column_name = 'is_fraud' THEN 'label' WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END
        AS feature_role,
    distinct_count,
    CASE feature_role WHEN 'label' THEN 0 WHEN 'numeric' THEN 1 ELSE distinct_count END AS vector_width
FROM counts JOIN types USING (column_name)
