-- The history rows that a model can score.
scorable_payments AS (
    SELECT * FROM card_transactions
    WHERE isfinite(amt) AND isfinite(lat) AND isfinite(long) AND city_pop IS NOT NULL
)
