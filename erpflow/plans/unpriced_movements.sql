-- Consumption movements of the 52 weeks ending 2025-06-30 that cannot be priced, by reason.
WITH moves AS (
    SELECT matnr, werks, mjahr, budat, CASE WHEN shkzg = 'S' THEN erfmg ELSE -erfmg END AS qty
    FROM matdoc
    WHERE budat BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
      AND bwart IN ('101', '201', '202', '221', '222', '261', '262', '551', '601')
      AND erfmg <> 0
),
ledger AS (
    SELECT materialnumber_matnr, valuationarea_bwkey, fiscalyear, TRY_CAST(postingperiod AS INTEGER) AS period,
           bool_or(NOT coalesce(movingaverageprice > 0 OR standardcost_stprs > 0, false) OR coalesce(priceunit_peinh, 0) <> 0) AS priced
    FROM material_ledger
    GROUP BY ALL
),
joined AS (
    SELECT m.*, l.priced
    FROM moves m
    LEFT JOIN ledger l
      ON l.materialnumber_matnr = m.matnr AND l.valuationarea_bwkey = m.werks
     AND l.fiscalyear = m.mjahr AND l.period = month(m.budat)
),
flagged AS (
    SELECT matnr, werks, mjahr AS fiscalyear, CAST(month(budat) AS INTEGER) AS period, qty,
           CASE WHEN priced IS NULL THEN 'no ledger row' WHEN NOT priced THEN 'no price unit' END AS reason
    FROM joined
)
SELECT matnr, werks, fiscalyear, period, reason, count(*) AS movements, CAST(sum(qty) AS DECIMAL(28, 3)) AS net_quantity
FROM flagged WHERE reason IS NOT NULL
GROUP BY ALL
