WITH RECURSIVE
-- include raw_events
, inputs AS (SELECT *, 'rf_v1' AS model_version FROM scorable_events),
-- include forest_decisions
, percentages AS (
    SELECT *, 100 * fraud_weight / (legit_weight + fraud_weight) AS pct FROM forest_nodes WHERE model_version = 'rf_v1'
),
steps AS (
    SELECT
        node.tree_no, node.node_no, coalesce(parent.feature, 'base') AS cause,
        (node.pct - coalesce(parent.pct, 0)) / (SELECT count(DISTINCT tree_no) FROM percentages) AS points
    FROM percentages AS node
    LEFT JOIN (SELECT *, unnest([left_child, right_child]) AS child FROM percentages WHERE feature <> '') AS parent
        ON parent.tree_no = node.tree_no AND parent.child = node.node_no
),
credits AS (
    SELECT
        input_no,
        sum(if(cause = 'base', points, 0)) AS base_points,
        sum(if(cause = 'amt', points, 0)) AS amt_points,
        sum(if(cause = 'lat', points, 0)) AS lat_points,
        sum(if(cause = 'long', points, 0)) AS long_points,
        sum(if(cause = 'city_pop', points, 0)) AS city_pop_points,
        sum(if(cause = 'category', points, 0)) AS category_points,
        sum(if(cause = 'gender', points, 0)) AS gender_points,
        sum(if(cause = 'state', points, 0)) AS state_points
    FROM walk JOIN steps USING (tree_no, node_no)
    GROUP BY input_no
)
SELECT
    topic_partition, topic_offset, fraud_probability,
    ['amt', 'lat', 'long', 'city_pop', 'category', 'gender', 'state'][list_grade_up([
        -amt_points, -lat_points, -long_points, -city_pop_points, -category_points, -gender_points, -state_points
    ])[1]] AS main_reason,
    credits.* EXCLUDE (input_no)
FROM forest_decisions JOIN credits USING (input_no)
WHERE recommended_action = 'BLOCK'
