-- The dashboard aggregates over a group of decisions.
count(*) AS transaction_count,
sum(amt) FILTER (isfinite(amt)) AS total_amount,
avg(amt) FILTER (isfinite(amt)) AS avg_amount,
max(amt) FILTER (isfinite(amt)) AS max_amount,
min(amt) FILTER (isfinite(amt)) AS min_amount,
avg(fraud_probability) FILTER (isfinite(fraud_probability)) AS avg_fraud_probability,
count(*) FILTER (ml_prediction = 1) AS predicted_fraud_count
