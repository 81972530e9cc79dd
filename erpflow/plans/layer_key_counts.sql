-- Rows and distinct material/plant keys per layer; keys with NULL parts count, NULL equal to NULL.
SELECT 'matdoc' AS table_name, count(*) AS row_count, count(DISTINCT (matnr, werks)) AS distinct_keys FROM matdoc
UNION ALL
SELECT 'matdoc_raw', count(*), count(DISTINCT (matnr, werks)) FROM matdoc_raw
UNION ALL
SELECT 'stock_weekly', count(*), count(DISTINCT (materialnumber_matnr, plant_werks)) FROM stock_weekly
UNION ALL
SELECT 'material_ledger', count(*), count(DISTINCT (materialnumber_matnr, valuationarea_bwkey)) FROM material_ledger
