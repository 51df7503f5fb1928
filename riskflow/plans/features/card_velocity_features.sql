WITH features AS (
    SELECT
        row_id,
        count(*) OVER last_hour AS count_1h,
        count(*) OVER last_day AS count_24h,
        count(*) OVER last_week AS count_7d,
        coalesce(sum(amt) FILTER (isfinite(amt)) OVER last_hour, 0) AS amount_1h,
        coalesce(sum(amt) FILTER (isfinite(amt)) OVER last_day, 0) AS amount_24h,
        coalesce(sum(amt) FILTER (isfinite(amt)) OVER last_week, 0) AS amount_7d
    FROM card_transactions
    WHERE cc_num IS NOT NULL AND unix_time IS NOT NULL
    WINDOW
        card AS (PARTITION BY cc_num ORDER BY unix_time),
        last_hour AS (card RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
        last_day AS (card RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
        last_week AS (card RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
)
SELECT row_id, features.* EXCLUDE (row_id) FROM card_transactions LEFT JOIN features USING (row_id)
