WITH all_texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text, true FROM benchmark
),
texts AS (
    SELECT doc_id, item_id, is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM all_texts
),
item_windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([words[place:place + 12] FOR place IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM texts
    WHERE is_item AND len(words) > 0
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item
),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM words
),
passages AS (
    SELECT doc_id, place, unnest([words[:width] FOR width IN widths]) AS passage
    FROM (SELECT *, (SELECT list(DISTINCT width) FROM item_windows) AS widths FROM ahead)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM passages JOIN item_windows USING (passage)
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE NOT is_item
