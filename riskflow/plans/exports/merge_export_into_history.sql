WITH
-- include export_records
, statements AS (
    SELECT trans_num, cc_num, merchant, amt, unix_time, is_fraud, false AS is_export, row_id AS arrival
    FROM card_transactions
    UNION ALL
    SELECT
        fields[19], fields[3]::BIGINT, fields[4], fields[6]::DOUBLE, fields[20]::BIGINT, fields[23]::INTEGER,
        true, line_id
    FROM good_records
)
SELECT
    trans_num, cc_num, merchant, amt, unix_time, is_fraud,
    CASE
        WHEN NOT is_export THEN 'kept'
        WHEN bool_and(is_export) OVER (PARTITION BY trans_num) THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM statements
WHERE trans_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY is_export DESC, arrival DESC) = 1
