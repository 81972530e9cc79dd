-- All movements of materials with at least one movement of 1500 units or more.
SELECT matnr, erfmg, shkzg, budat, werks, mjahr, bwart
FROM matdoc
WHERE matnr IN (SELECT matnr FROM matdoc WHERE erfmg >= 1500)
