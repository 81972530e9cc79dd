-- The transformations as written into the checked, described table.
SELECT * FROM bw_transformations
