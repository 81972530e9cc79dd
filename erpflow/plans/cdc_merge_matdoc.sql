-- The material documents after merging the changes stamped at or after the table's newest stamp.
WITH mark AS (
    SELECT coalesce(max(recordstamp), TIMESTAMPTZ '1940-12-25 05:30:00+00') AS m FROM matdoc
),
cand AS (
    SELECT r.* FROM matdoc_raw r, mark WHERE r.recordstamp >= mark.m AND mandt IS NOT NULL AND key1 IS NOT NULL AND key2 IS NOT NULL AND key3 IS NOT NULL AND key4 IS NOT NULL AND key5 IS NOT NULL AND key6 IS NOT NULL
),
win AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (
        PARTITION BY mandt, key1, key2, key3, key4, key5, key6
        ORDER BY recordstamp DESC, CASE WHEN operation_flag = 'D' THEN 'ZZ' ELSE operation_flag END DESC NULLS LAST,
                 matnr ASC NULLS FIRST, werks ASC NULLS FIRST, lgort ASC NULLS FIRST, charg ASC NULLS FIRST, mjahr ASC NULLS FIRST, budat ASC NULLS FIRST, bwart ASC NULLS FIRST, shkzg ASC NULLS FIRST, erfmg ASC NULLS FIRST, meins ASC NULLS FIRST, dmbtr ASC NULLS FIRST, waers ASC NULLS FIRST, bukrs ASC NULLS FIRST, sobkz ASC NULLS FIRST, insmk ASC NULLS FIRST, bstaus_sg ASC NULLS FIRST) = 1
),
kept AS (
    SELECT t.mandt, t.key1, t.key2, t.key3, t.key4, t.key5, t.key6, t.matnr, t.werks, t.lgort, t.charg, t.mjahr, t.budat, t.bwart, t.shkzg, t.erfmg, t.meins, t.dmbtr, t.waers, t.bukrs, t.sobkz, t.insmk, t.bstaus_sg, t.recordstamp FROM matdoc t LEFT JOIN win w ON t.mandt = w.mandt AND t.key1 = w.key1 AND t.key2 = w.key2 AND t.key3 = w.key3 AND t.key4 = w.key4 AND t.key5 = w.key5 AND t.key6 = w.key6
    WHERE w.mandt IS NULL OR w.operation_flag IS NULL OR w.operation_flag NOT IN ('D', 'I', 'U')
),
updated AS (
    SELECT t.mandt, t.key1, t.key2, t.key3, t.key4, t.key5, t.key6, coalesce(w.matnr, 'X') AS matnr, coalesce(w.werks, '') AS werks, coalesce(w.lgort, '') AS lgort, coalesce(w.charg, '') AS charg, w.mjahr, w.budat, coalesce(w.bwart, '') AS bwart, coalesce(w.shkzg, '') AS shkzg, w.erfmg, coalesce(w.meins, '') AS meins, w.dmbtr, coalesce(w.waers, '') AS waers, coalesce(w.bukrs, '') AS bukrs, coalesce(w.sobkz, '') AS sobkz, coalesce(w.insmk, '') AS insmk, coalesce(w.bstaus_sg, '') AS bstaus_sg, w.recordstamp FROM matdoc t JOIN win w ON t.mandt = w.mandt AND t.key1 = w.key1 AND t.key2 = w.key2 AND t.key3 = w.key3 AND t.key4 = w.key4 AND t.key5 = w.key5 AND t.key6 = w.key6
    WHERE w.operation_flag IN ('I', 'U')
),
inserted AS (
    SELECT w.mandt, w.key1, w.key2, w.key3, w.key4, w.key5, w.key6, coalesce(w.matnr, '') AS matnr, coalesce(w.werks, '') AS werks, coalesce(w.lgort, '') AS lgort, coalesce(w.charg, '') AS charg, w.mjahr, w.budat, coalesce(w.bwart, '') AS bwart, coalesce(w.shkzg, '') AS shkzg, w.erfmg, coalesce(w.meins, '') AS meins, w.dmbtr, coalesce(w.waers, '') AS waers, coalesce(w.bukrs, '') AS bukrs, coalesce(w.sobkz, '') AS sobkz, coalesce(w.insmk, '') AS insmk, coalesce(w.bstaus_sg, '') AS bstaus_sg, w.recordstamp FROM win w
    WHERE NOT EXISTS (SELECT 1 FROM matdoc t WHERE t.mandt = w.mandt AND t.key1 = w.key1 AND t.key2 = w.key2 AND t.key3 = w.key3 AND t.key4 = w.key4 AND t.key5 = w.key5 AND t.key6 = w.key6)
      AND (w.operation_flag IS NULL OR w.operation_flag <> 'D')
),
merged AS (
    SELECT * FROM kept UNION ALL SELECT * FROM updated UNION ALL SELECT * FROM inserted
)
SELECT * FROM merged
