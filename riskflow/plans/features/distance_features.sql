-- Points are unit vectors here, and a distance is the arc over the chord between two of them.
WITH points AS (
    SELECT
        row_id, cc_num, unix_time,
        CASE WHEN isfinite(lat + long) AND abs(lat) <= 90 AND abs(long) <= 180 THEN [
            cos(radians(lat)) * cos(radians(long)), cos(radians(lat)) * sin(radians(long)), sin(radians(lat))
        ] END AS home,
        CASE WHEN isfinite(merch_lat + merch_long) AND abs(merch_lat) <= 90 AND abs(merch_long) <= 180 THEN [
            cos(radians(merch_lat)) * cos(radians(merch_long)),
            cos(radians(merch_lat)) * sin(radians(merch_long)),
            sin(radians(merch_lat))
        ] END AS shop
    FROM card_transactions
),
hops AS (
    SELECT
        row_id,
        2 * 6371 * asin(list_distance(shop, lag(shop) OVER card) / 2) AS hop_km,
        (unix_time - lag(unix_time) OVER card) / 3600 AS hours
    FROM points
    WHERE cc_num IS NOT NULL AND unix_time IS NOT NULL AND shop IS NOT NULL
    WINDOW card AS (PARTITION BY cc_num ORDER BY unix_time, row_id)
)
SELECT
    row_id,
    2 * 6371 * asin(list_distance(home, shop) / 2) AS home_km,
    hop_km,
    hop_km / nullif(hours, 0) AS hop_kmh
FROM points LEFT JOIN hops USING (row_id)
