WITH
-- include raw_events
SELECT * EXCLUDE (value, body) FROM raw_events
