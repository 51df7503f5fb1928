SELECT doc_id, n_shingles, component_id
FROM (
-- include near_duplicate_links
)
