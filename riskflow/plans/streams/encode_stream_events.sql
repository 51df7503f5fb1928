WITH
-- include raw_events
,
-- include value_ranks
SELECT
    topic_partition, topic_offset,
    coalesce(list_position(categories, category) - 1, len(categories))::INTEGER AS category_index,
    coalesce(list_position(genders, gender) - 1, len(genders))::INTEGER AS gender_index,
    coalesce(list_position(states, state) - 1, len(states))::INTEGER AS state_index,
    (4 + len(categories) + len(genders) + len(states))::INTEGER AS vector_size,
    [hot::INTEGER FOR hot IN [
        3 + list_position(categories, category),
        3 + len(categories) + list_position(genders, gender),
        3 + len(categories) + len(genders) + list_position(states, state)
    ] IF hot IS NOT NULL] AS hot_positions
FROM (
    SELECT *, unnest(lists)
    FROM (SELECT *, (SELECT value_lists FROM value_lists) AS lists FROM scorable_events)
)
