-- Schedule lines due before 2025-06-30 whose item is neither delivered in full nor deleted.
SELECT i.ebeln AS DocumentNumber, i.matnr AS materialnumber, s.menge AS Quantity,
       CAST(date_diff('day', s.eindt, DATE '2025-06-30') AS INTEGER) AS OverDueByDays
FROM po_items i
JOIN po_schedule s ON s.ebeln = i.ebeln AND s.ebelp = i.ebelp
WHERE s.eindt < DATE '2025-06-30'
  AND i.elikz IS NOT NULL AND i.elikz <> 'X'
  AND (i.loekz = '' OR i.loekz IS NULL)
