-- Weekly stock rows whose characteristic is exactly 'Blocked'.
SELECT materialnumber_matnr, materialtext_maktx, plant_werks, weekenddate, quantityweeklycumulative
FROM stock_weekly
WHERE stockcharacteristic = 'Blocked'
