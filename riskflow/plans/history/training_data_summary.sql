WITH marked AS (
    SELECT *, CASE
        WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN 'unlabelled'
        WHEN (isfinite(amt) AND isfinite(lat) AND isfinite(long) AND city_pop IS NOT NULL) IS NOT TRUE
            THEN 'skipped'
        WHEN ('0x' || md5(coalesce(trans_num, row_id::VARCHAR))[:8])::BIGINT % 100 < 80 THEN 'train'
        ELSE 'test'
    END AS fate
    FROM card_transactions
)
SELECT
    count(*) AS total_count,
    count(*) FILTER (is_fraud = 0) AS legit_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (fate = 'unlabelled') AS unlabelled_count,
    legit_count / nullif(fraud_count, 0) AS class_weight,
    count(trans_num) - count(DISTINCT trans_num) AS repeat_count,
    count(*) FILTER (fate = 'skipped') AS skipped_count,
    count(*) FILTER (fate = 'train') AS train_count,
    count(*) FILTER (fate = 'test') AS test_count
FROM marked
