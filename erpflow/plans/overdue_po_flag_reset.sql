-- Purchase order items with the delivery-complete flag blanked on the 100 smallest overdue documents.
WITH overdue AS (
SELECT i.ebeln AS DocumentNumber, i.matnr AS materialnumber, s.menge AS Quantity,
       CAST(date_diff('day', s.eindt, DATE '2025-06-30') AS INTEGER) AS OverDueByDays
FROM po_items i
JOIN po_schedule s ON s.ebeln = i.ebeln AND s.ebelp = i.ebelp
WHERE s.eindt < DATE '2025-06-30'
  AND i.elikz IS NOT NULL AND i.elikz <> 'X'
  AND (i.loekz = '' OR i.loekz IS NULL)
), chosen AS (SELECT DISTINCT DocumentNumber FROM overdue ORDER BY DocumentNumber LIMIT 100)
SELECT i.ebeln, i.ebelp, i.matnr, i.werks, i.menge, i.meins, i.netpr,
       CASE WHEN c.DocumentNumber IS NOT NULL THEN '' ELSE i.elikz END AS elikz,
       i.loekz, i.aedat
FROM po_items i
LEFT JOIN chosen c ON c.DocumentNumber = i.ebeln
