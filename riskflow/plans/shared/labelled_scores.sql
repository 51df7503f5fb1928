-- The held-out rows with a label and a score that is a probability.
-- Parquet statistics leave NaN out, so DuckDB may skip the range test; NaN is excluded by itself.
labelled_scores AS (
    SELECT *, probability[2] AS score
    FROM holdout_predictions
    WHERE is_fraud IN (0, 1) AND probability[2] BETWEEN 0 AND 1 AND NOT isnan(probability[2])
)
