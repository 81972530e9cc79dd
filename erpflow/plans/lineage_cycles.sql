-- Active edges whose target reaches their source.
WITH RECURSIVE e AS (
    SELECT DISTINCT tranid, sourcename, targetname FROM bw_transformations WHERE objvers = 'A'
),
reach(a, b) AS (
    SELECT sourcename, targetname FROM e
    UNION
    SELECT r.a, e.targetname FROM reach r JOIN e ON e.sourcename = r.b
)
SELECT tranid, sourcename, targetname
FROM e
WHERE sourcename = targetname
   OR EXISTS (SELECT 1 FROM reach r WHERE r.a = e.targetname AND r.b = e.sourcename)
