SELECT column_name, count(*) FILTER (is_missing) AS null_count, avg(is_missing::INTEGER) AS null_share
FROM (
    UNPIVOT (SELECT COLUMNS(*) IS NULL FROM card_transactions) ON COLUMNS(*) INTO NAME column_name VALUE is_missing
)
GROUP BY column_name
HAVING bool_or(is_missing)
