WITH
-- include value_ranks
,
-- include scorable_payments
SELECT
    row_id, is_fraud,
    [amt, lat, long, city_pop]
        || [if(known = category, 1, 0) FOR known IN categories]
        || [if(known = gender, 1, 0) FOR known IN genders]
        || [if(known = state, 1, 0) FOR known IN states] AS features
FROM (
    SELECT *, unnest(lists)
    FROM (SELECT *, (SELECT value_lists FROM value_lists) AS lists FROM scorable_payments)
)
