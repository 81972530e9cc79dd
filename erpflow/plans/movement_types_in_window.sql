-- Listed movement types posted in the 52 weeks ending 2025-06-30.
SELECT DISTINCT bwart
FROM matdoc
WHERE bwart IN ('101') AND budat BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
