-- Each transaction's latest report that says 0 or 1.
current_labels AS (
    SELECT transaction_id, is_fraud
    FROM confirmed_labels
    WHERE is_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY confirmed_at DESC, label_id DESC) = 1
)
