-- Rows each reporting table holds for material 000000000000100001.
SELECT 'stock_weekly' AS table_name, count(*) FILTER (WHERE materialnumber_matnr = '000000000000100001') AS row_count FROM stock_weekly
UNION ALL SELECT 'stock_monthly', count(*) FILTER (WHERE materialnumber_matnr = '000000000000100001') FROM stock_monthly
UNION ALL SELECT 'po_items', count(*) FILTER (WHERE matnr = '000000000000100001') FROM po_items
UNION ALL SELECT 'material_ledger', count(*) FILTER (WHERE materialnumber_matnr = '000000000000100001') FROM material_ledger
UNION ALL SELECT 'material_texts', count(*) FILTER (WHERE materialnumber_matnr = '000000000000100001') FROM material_texts
