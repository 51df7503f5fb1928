WITH features AS (
    SELECT
        row_id,
        count(*) OVER last_hour AS count_1h,
        count(*) OVER last_day AS count_24h,
        coalesce(sum(amt) FILTER (isfinite(amt)) OVER last_day, 0) AS amount_24h,
        count(DISTINCT cc_num) OVER last_day AS cards_24h
    FROM card_transactions
    WHERE merchant IS NOT NULL AND unix_time IS NOT NULL
    WINDOW
        shop AS (PARTITION BY merchant ORDER BY unix_time),
        last_hour AS (shop RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
        last_day AS (shop RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
)
SELECT row_id, features.* EXCLUDE (row_id) FROM card_transactions LEFT JOIN features USING (row_id)
