WITH
-- include raw_events
SELECT
    topic_partition, topic_offset, broker_timestamp, transaction_id,
    CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_an_object'
        WHEN isfinite(amt) IS NOT TRUE THEN 'bad_amt'
        WHEN isfinite(lat) IS NOT TRUE THEN 'bad_lat'
        WHEN isfinite(long) IS NOT TRUE THEN 'bad_long'
        ELSE 'bad_city_pop'
    END AS reason,
    coalesce(octet_length(value), 0)::INTEGER AS value_bytes
FROM raw_events ANTI JOIN scorable_events USING (topic_partition, topic_offset)
