-- The values of each text training column, most frequent first.
value_ranks AS (
    SELECT
        column_name, text_value, count(*) AS row_count,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text_value) - 1 AS value_index
    FROM (
        UNPIVOT (SELECT trans_date_trans_time, category, gender, state, dob FROM card_transactions)
        ON COLUMNS(*) INTO NAME column_name VALUE text_value
    )
    GROUP BY column_name, text_value
),
value_lists AS (
    SELECT
        coalesce(list(text_value ORDER BY value_index) FILTER (column_name = 'category'), []) AS categories,
        coalesce(list(text_value ORDER BY value_index) FILTER (column_name = 'gender'), []) AS genders,
        coalesce(list(text_value ORDER BY value_index) FILTER (column_name = 'state'), []) AS states
    FROM value_ranks
)
