-- Each scorable event's card and that card's previous 24 hours.
WITH
-- include raw_events
, cards AS (
    SELECT "first", "last", street, min(cc_num) AS cc_num
    FROM card_transactions
    GROUP BY ALL
    HAVING count(DISTINCT cc_num) = 1
)
SELECT
    topic_partition, topic_offset, cc_num,
    if(cc_num IS NULL, NULL, count(*) OVER last_day) AS count_24h,
    if(cc_num IS NULL, NULL, coalesce(sum(amt) OVER last_day, 0)) AS amount_24h
FROM scorable_events LEFT JOIN cards USING ("first", "last", street)
WINDOW last_day AS (
    PARTITION BY cc_num ORDER BY epoch_us(broker_timestamp) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
)
