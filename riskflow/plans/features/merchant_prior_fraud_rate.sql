WITH dated AS (
    SELECT row_id, merchant, floor(unix_time / 86400) AS day_no, if(is_fraud IN (0, 1), is_fraud, NULL) AS label
    FROM card_transactions
    WHERE unix_time IS NOT NULL
),
features AS (
    SELECT
        row_id,
        if(merchant IS NULL, 0, count(label) OVER own_past) AS prior_count,
        if(merchant IS NULL, 0, count(*) FILTER (label = 1) OVER own_past) AS prior_frauds,
        avg(label) OVER past AS overall_rate,
        if(prior_count > 0, prior_frauds / prior_count, overall_rate) AS merchant_rate
    FROM dated
    WINDOW
        past AS (ORDER BY day_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        own_past AS (PARTITION BY merchant ORDER BY day_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id, features.* EXCLUDE (row_id) FROM card_transactions LEFT JOIN features USING (row_id)
