-- Every active edge downstream of each seed named like 'Z%_DS_000%', with its smallest hop number.
WITH RECURSIVE e AS (
    SELECT DISTINCT tranid, sourcename, targetname FROM bw_transformations WHERE objvers = 'A'
),
seeds AS (
    SELECT DISTINCT sourcename AS seed FROM e WHERE sourcename LIKE 'Z%_DS_000%'
),
walk(seed, tranid, sourcename, targetname, hop) AS (
    SELECT s.seed, e.tranid, e.sourcename, e.targetname, 1
    FROM seeds s JOIN e ON e.sourcename = s.seed
    UNION
    SELECT w.seed, e.tranid, e.sourcename, e.targetname, w.hop + 1
    FROM walk w JOIN e ON e.sourcename = w.targetname
    WHERE w.hop < (SELECT count(*) FROM e)
)
SELECT seed, tranid, sourcename, targetname, CAST(min(hop) AS INTEGER) AS hop
FROM walk
GROUP BY seed, tranid, sourcename, targetname
