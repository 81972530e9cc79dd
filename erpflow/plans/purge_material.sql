-- Rows removed and remaining per reporting table after purging material 000000000000100001.
SELECT 'stock_weekly' AS table_name,
       count(*) FILTER (WHERE materialnumber_matnr = '000000000000100001') AS rows_removed,
       count(*) FILTER (WHERE materialnumber_matnr IS NULL OR materialnumber_matnr <> '000000000000100001') AS rows_remaining
FROM stock_weekly
UNION ALL SELECT 'stock_monthly',
       count(*) FILTER (WHERE materialnumber_matnr = '000000000000100001'),
       count(*) FILTER (WHERE materialnumber_matnr IS NULL OR materialnumber_matnr <> '000000000000100001')
FROM stock_monthly
UNION ALL SELECT 'po_items',
       count(*) FILTER (WHERE matnr = '000000000000100001'),
       count(*) FILTER (WHERE matnr IS NULL OR matnr <> '000000000000100001')
FROM po_items
UNION ALL SELECT 'material_ledger',
       count(*) FILTER (WHERE materialnumber_matnr = '000000000000100001'),
       count(*) FILTER (WHERE materialnumber_matnr IS NULL OR materialnumber_matnr <> '000000000000100001')
FROM material_ledger
UNION ALL SELECT 'material_texts',
       count(*) FILTER (WHERE materialnumber_matnr = '000000000000100001'),
       count(*) FILTER (WHERE materialnumber_matnr IS NULL OR materialnumber_matnr <> '000000000000100001')
FROM material_texts
