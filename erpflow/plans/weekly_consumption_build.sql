-- Zero-filled weekly net consumption per material over the 52 weeks ending 2025-06-30.
WITH moves AS (
    SELECT matnr, werks, mjahr, budat,
           CASE WHEN shkzg = 'S' THEN erfmg ELSE -erfmg END AS qty
    FROM matdoc
    WHERE budat BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
      AND bwart IN ('101', '201', '202', '221', '222', '261', '262', '551', '601')
      AND erfmg <> 0
),
priced AS (
    SELECT m.matnr, m.budat, m.qty,
           m.qty * CASE
               WHEN l.movingaverageprice > 0 THEN l.movingaverageprice / NULLIF(l.priceunit_peinh, 0)
               WHEN l.standardcost_stprs > 0 THEN l.standardcost_stprs / NULLIF(l.priceunit_peinh, 0)
               ELSE 0 END AS value
    FROM moves m
    LEFT JOIN material_ledger l
      ON l.materialnumber_matnr = m.matnr
     AND l.valuationarea_bwkey = m.werks
     AND l.fiscalyear = m.mjahr
     AND TRY_CAST(l.postingperiod AS INTEGER) = month(m.budat)
),
weekly AS (
    SELECT matnr, CAST(budat - CAST(dayofweek(budat) AS INTEGER) AS DATE) AS wk, sum(qty) AS q, sum(value) AS v
    FROM priced GROUP BY 1, 2
),
weeks AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2024-06-30', TIMESTAMP '2025-06-29', INTERVAL 7 DAY)) AS DATE) AS wk
),
grid AS (
    SELECT d.matnr, w.wk FROM (SELECT DISTINCT matnr FROM moves) d CROSS JOIN weeks w
)
SELECT g.matnr AS materialnumber,
       t.materialtext_maktx AS materialtext,
       g.wk AS consumption_week,
       CAST(coalesce(a.q, 0) AS DOUBLE) AS final_net_consumption_quantity,
       CAST(coalesce(a.v, 0) AS DOUBLE) AS final_consumption_value
FROM grid g
LEFT JOIN weekly a ON a.matnr = g.matnr AND a.wk = g.wk
LEFT JOIN material_texts t ON t.materialnumber_matnr = g.matnr
