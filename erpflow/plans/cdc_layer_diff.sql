-- Current-state rows the change log's latest state does not explain, after turning empty values into NULL.
WITH cand AS (
    SELECT * FROM matdoc_raw WHERE mandt IS NOT NULL AND key1 IS NOT NULL AND key2 IS NOT NULL AND key3 IS NOT NULL AND key4 IS NOT NULL AND key5 IS NOT NULL AND key6 IS NOT NULL
),
win AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (
        PARTITION BY mandt, key1, key2, key3, key4, key5, key6
        ORDER BY recordstamp DESC, CASE WHEN operation_flag = 'D' THEN 'ZZ' ELSE operation_flag END DESC NULLS LAST,
                 matnr ASC NULLS FIRST, werks ASC NULLS FIRST, lgort ASC NULLS FIRST, charg ASC NULLS FIRST, mjahr ASC NULLS FIRST, budat ASC NULLS FIRST, bwart ASC NULLS FIRST, shkzg ASC NULLS FIRST, erfmg ASC NULLS FIRST, meins ASC NULLS FIRST, dmbtr ASC NULLS FIRST, waers ASC NULLS FIRST, bukrs ASC NULLS FIRST, sobkz ASC NULLS FIRST, insmk ASC NULLS FIRST, bstaus_sg ASC NULLS FIRST) = 1
),
expected AS (
    SELECT w.* FROM win w
    WHERE (w.operation_flag IS NULL OR w.operation_flag <> 'D')
      AND EXISTS (SELECT 1 FROM material_ledger l WHERE l.materialnumber_matnr = w.matnr AND l.valuationarea_bwkey = w.werks)
)
SELECT NULLIF(g.mandt, '') AS mandt, NULLIF(g.key1, '') AS key1, NULLIF(g.key2, '') AS key2, NULLIF(g.key3, '') AS key3, NULLIF(g.key4, '') AS key4, NULLIF(g.key5, '') AS key5, NULLIF(g.key6, '') AS key6, NULLIF(g.matnr, '') AS matnr, NULLIF(g.werks, '') AS werks, NULLIF(g.lgort, '') AS lgort, NULLIF(g.charg, '') AS charg, NULLIF(g.mjahr, '') AS mjahr, NULLIF(g.budat, DATE '1970-01-01') AS budat, NULLIF(g.bwart, '') AS bwart, NULLIF(g.shkzg, '') AS shkzg, NULLIF(g.erfmg, 0) AS erfmg, NULLIF(g.meins, '') AS meins, NULLIF(g.dmbtr, 0) AS dmbtr, NULLIF(g.waers, '') AS waers, NULLIF(g.bukrs, '') AS bukrs, NULLIF(g.sobkz, '') AS sobkz, NULLIF(g.insmk, '') AS insmk, NULLIF(g.bstaus_sg, '') AS bstaus_sg FROM matdoc g
EXCEPT
SELECT NULLIF(e.mandt, '') AS mandt, NULLIF(e.key1, '') AS key1, NULLIF(e.key2, '') AS key2, NULLIF(e.key3, '') AS key3, NULLIF(e.key4, '') AS key4, NULLIF(e.key5, '') AS key5, NULLIF(e.key6, '') AS key6, NULLIF(e.matnr, '') AS matnr, NULLIF(e.werks, '') AS werks, NULLIF(e.lgort, '') AS lgort, NULLIF(e.charg, '') AS charg, NULLIF(e.mjahr, '') AS mjahr, NULLIF(e.budat, DATE '1970-01-01') AS budat, NULLIF(e.bwart, '') AS bwart, NULLIF(e.shkzg, '') AS shkzg, NULLIF(e.erfmg, 0) AS erfmg, NULLIF(e.meins, '') AS meins, NULLIF(e.dmbtr, 0) AS dmbtr, NULLIF(e.waers, '') AS waers, NULLIF(e.bukrs, '') AS bukrs, NULLIF(e.sobkz, '') AS sobkz, NULLIF(e.insmk, '') AS insmk, NULLIF(e.bstaus_sg, '') AS bstaus_sg FROM expected e
