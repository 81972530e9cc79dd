-- Active edges exactly 1, 2 and 3 hops downstream of sources named like 'ZAA_DS_000%'.
WITH e AS (
    SELECT DISTINCT tranid, sourcename, targetname, sourcetype, targettype
    FROM bw_transformations WHERE objvers = 'A'
),
h1 AS (SELECT * FROM e WHERE sourcename LIKE 'ZAA_DS_000%'),
h2 AS (SELECT * FROM e WHERE sourcename IN (SELECT targetname FROM h1)),
h3 AS (SELECT * FROM e WHERE sourcename IN (SELECT targetname FROM h2))
SELECT 1 AS hop, tranid, sourcename, targetname, sourcetype, targettype FROM h1
UNION ALL SELECT 2, tranid, sourcename, targetname, sourcetype, targettype FROM h2
UNION ALL SELECT 3, tranid, sourcename, targetname, sourcetype, targettype FROM h3
