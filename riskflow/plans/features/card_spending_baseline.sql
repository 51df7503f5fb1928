SELECT
    row_id,
    (count(*) OVER previous)::INTEGER AS prior_count,
    avg(amt) OVER previous AS prior_mean_amt,
    max(amt) OVER previous AS prior_max_amt,
    if(prior_mean_amt > 0.0001, amt / prior_mean_amt, NULL) AS amt_ratio,
    unix_time - lag(unix_time) OVER card AS seconds_since_previous
FROM card_transactions
WHERE cc_num IS NOT NULL AND unix_time IS NOT NULL AND isfinite(amt)
WINDOW
    card AS (PARTITION BY cc_num ORDER BY unix_time, row_id),
    previous AS (card ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
