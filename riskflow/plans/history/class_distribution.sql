SELECT is_fraud, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM card_transactions
GROUP BY is_fraud
