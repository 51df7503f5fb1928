-- Walks every row of "inputs", which names its model_version, down each tree of that model.
numbered_inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS input_no FROM inputs),
roots AS (
    SELECT model_version, tree_no, node_no FROM forest_nodes
    EXCEPT
    SELECT model_version, tree_no, unnest([left_child, right_child]) FROM forest_nodes WHERE feature <> ''
),
walk AS (
    SELECT input_no, model_version, tree_no, node_no, amt, lat, long, city_pop, category, gender, state
    FROM numbered_inputs JOIN roots USING (model_version)
    UNION ALL
    SELECT walk.* REPLACE (if(
        CASE feature
            WHEN 'amt' THEN amt > threshold
            WHEN 'lat' THEN lat > threshold
            WHEN 'long' THEN long > threshold
            WHEN 'city_pop' THEN city_pop > threshold
            WHEN 'category' THEN category = match_value
            WHEN 'gender' THEN gender = match_value
            WHEN 'state' THEN state = match_value
        END, right_child, left_child) AS node_no)
    FROM walk JOIN forest_nodes USING (model_version, tree_no, node_no)
    WHERE feature <> ''
),
forest_scores AS (
    SELECT input_no, avg(fraud_weight / (legit_weight + fraud_weight)) AS score
    FROM walk JOIN forest_nodes USING (model_version, tree_no, node_no)
    WHERE feature = ''
    GROUP BY input_no
),
forest_decisions AS (
    SELECT
        *,
        100 * score AS fraud_probability,
        (100 * score > 50)::INTEGER AS ml_prediction,
        CASE WHEN 100 * score > 50 THEN 'HIGH_RISK' WHEN 100 * score > 40 THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END
            AS fraud_status,
        CASE WHEN 100 * score > 50 THEN 'BLOCK' WHEN 100 * score > 30 THEN 'FLAG' ELSE 'APPROVE' END
            AS recommended_action
    FROM numbered_inputs JOIN forest_scores USING (input_no)
)
