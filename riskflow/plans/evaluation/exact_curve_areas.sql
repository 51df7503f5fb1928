WITH
-- include labelled_scores
,
-- include curves
SELECT * FROM curve_areas
