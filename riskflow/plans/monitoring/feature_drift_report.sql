WITH
-- include raw_events
,
-- include scorable_payments
, sides AS (
    SELECT false AS is_live, amt, lat, long, city_pop, category, gender, state FROM scorable_payments
    UNION ALL
    SELECT true, amt, lat, long, city_pop, category, gender, state FROM scorable_events
),
numbers AS (
    SELECT is_live, unnest(['amt', 'lat', 'long', 'city_pop']) AS feature, unnest([amt, lat, long, city_pop]) AS x
    FROM sides
),
deciles AS (
    SELECT feature, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS ascending FROM numbers WHERE NOT is_live GROUP BY feature)
),
bucketed AS (
    SELECT is_live, feature, len([edge FOR edge IN edges IF edge < x])::VARCHAR AS bucket
    FROM numbers JOIN deciles USING (feature)
    UNION ALL
    SELECT is_live, unnest(['category', 'gender', 'state']), unnest([category, gender, state]) FROM sides
),
shares AS (
    SELECT
        feature,
        (sum(count(*) FILTER (NOT is_live)) OVER (PARTITION BY feature))::BIGINT AS history_count,
        (sum(count(*) FILTER (is_live)) OVER (PARTITION BY feature))::BIGINT AS stream_count,
        greatest(count(*) FILTER (NOT is_live) / history_count, 0.0001) AS h,
        greatest(count(*) FILTER (is_live) / stream_count, 0.0001) AS s
    FROM bucketed
    GROUP BY feature, bucket
)
SELECT feature, history_count, stream_count, count(*) AS bucket_count, sum((s - h) * ln(s / h)) AS stability_index
FROM shares
WHERE history_count > 0 AND stream_count > 0
GROUP BY feature, history_count, stream_count
