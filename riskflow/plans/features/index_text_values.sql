WITH
-- include value_ranks
SELECT * FROM value_ranks
