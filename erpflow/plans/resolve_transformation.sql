-- The infosource fed by source 'ZAA_DS_0000' and the transformation between them.
WITH m AS (
    SELECT * FROM bw_transformations WHERE objvers = 'A' AND sourcename LIKE 'ZAA_DS_0000'
),
info AS (SELECT (SELECT targetname FROM m) AS infosource)
SELECT infosource, (SELECT tranid FROM m WHERE targetname LIKE info.infosource) AS transformation
FROM info
