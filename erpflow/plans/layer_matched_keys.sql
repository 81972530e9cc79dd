-- Material/plant keys of the change-capture layer present in weekly stock reporting.
SELECT DISTINCT m.matnr, m.werks
FROM matdoc m
WHERE EXISTS (
    SELECT 1 FROM stock_weekly s WHERE s.materialnumber_matnr = m.matnr AND s.plant_werks = m.werks
)
