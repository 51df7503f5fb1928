-- The curve points and areas of "labelled_scores". The ROC area comes from the frauds' rank sum.
curve_points AS (
    SELECT
        model_version, score,
        (sum(sum(is_fraud)) OVER down)::BIGINT AS tp,
        (sum(sum(1 - is_fraud)) OVER down)::BIGINT AS fp,
        (sum(sum(is_fraud)) OVER model)::BIGINT AS fraud_count,
        (sum(sum(1 - is_fraud)) OVER model)::BIGINT AS legit_count
    FROM labelled_scores
    GROUP BY model_version, score
    WINDOW model AS (PARTITION BY model_version), down AS (PARTITION BY model_version ORDER BY score DESC)
),
trapezoids AS (
    SELECT
        model_version, fraud_count, legit_count,
        (tp - lag(tp, 1, 0) OVER down) / fraud_count
            * (tp / (tp + fp) + coalesce(lag(tp / (tp + fp)) OVER down, tp / (tp + fp))) / 2 AS area
    FROM curve_points
    WINDOW down AS (PARTITION BY model_version ORDER BY score DESC)
),
rank_sums AS (
    SELECT model_version, sum(is_fraud * mean_rank) AS rank_sum
    FROM (
        SELECT
            model_version, is_fraud,
            rank() OVER (PARTITION BY model_version ORDER BY score)
                + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS mean_rank
        FROM labelled_scores
    )
    GROUP BY model_version
),
curve_areas AS (
    SELECT
        model_version, fraud_count, legit_count,
        (rank_sum - fraud_count * (fraud_count + 1) / 2) / nullif(fraud_count * legit_count, 0) AS auc_roc,
        if(fraud_count * legit_count > 0, sum(area), NULL) AS auc_pr
    FROM trapezoids JOIN rank_sums USING (model_version)
    GROUP BY model_version, fraud_count, legit_count, rank_sum
)
