-- All latencies of each hour and model, in which the sketched percentiles must be found near their rank.
WITH
-- include published_decisions
SELECT
    date_trunc('hour', processing_timestamp) AS hour_start, model_version,
    list_sort(list((epoch_us(processing_timestamp) - epoch_us(event_time)) // 1000)) AS latencies_ms
FROM published_decisions
WHERE processing_timestamp >= event_time
GROUP BY ALL
