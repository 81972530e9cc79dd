-- ABC class by consumption value and XYZ class by demand steadiness, per moved material (as of 2025-06-30).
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
),
weekly_rows AS (
    SELECT g.matnr AS materialnumber, coalesce(a.q, 0) AS q, coalesce(a.v, 0) AS v
    FROM grid g
    LEFT JOIN weekly a ON a.matnr = g.matnr AND a.wk = g.wk
    LEFT JOIN material_texts t ON t.materialnumber_matnr = g.matnr
),
per_material AS (
    SELECT materialnumber,
           sum(v) AS tv,
           sum(q) AS sq,
           CAST(sum(q) AS DOUBLE) / count(*) AS mean_q,
           stddev_samp(CAST(q AS DOUBLE)) AS sd_q
    FROM weekly_rows GROUP BY 1
),
ranked AS (
    SELECT *,
           sum(tv) OVER (ORDER BY tv DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(tv) OVER () AS total
    FROM per_material
),
scored AS (
    SELECT *, CASE WHEN sq = 0 THEN NULL ELSE sd_q / mean_q END AS cov FROM ranked
)
SELECT materialnumber,
       CAST(tv AS DOUBLE) AS total_consumption_value,
       CASE WHEN total = 0 THEN 'C'
            WHEN cum / total <= 0.80 THEN 'A'
            WHEN cum / total <= 0.95 THEN 'B'
            ELSE 'C' END AS abc_class,
       mean_q AS avg_weekly_consumption,
       sd_q AS stdev_weekly_consumption,
       cov AS coefficient_of_variation,
       CASE WHEN sq = 0 THEN 'Z'
            WHEN cov < 0.5 THEN 'X'
            WHEN cov <= 1.0 THEN 'Y'
            ELSE 'Z' END AS xyz_class
FROM scored
