-- Latest critical-shortage row per material; materials that recovered later keep their last short week.
WITH stock AS (
WITH pos AS (
    SELECT materialnumber_matnr, materialtext_maktx, baseunitofmeasure_meins, weekenddate, safetystock_eisbe,
           CAST(sum(CASE WHEN stockcharacteristic = 'Unrestricted' THEN quantityweeklycumulative ELSE 0 END) AS DECIMAL(28, 3)) AS StockInHand,
           CAST(sum(CASE WHEN stockcharacteristic = 'Blocked' THEN quantityweeklycumulative ELSE 0 END) AS DECIMAL(28, 3)) AS BlockedQty,
           CAST(sum(CASE WHEN stockcharacteristic = 'Unrestricted' THEN amountweeklycumulative ELSE 0 END) AS DECIMAL(28, 2)) AS AmountInHand,
           CAST(sum(CASE WHEN stockcharacteristic = 'Blocked' THEN amountweeklycumulative ELSE 0 END) AS DECIMAL(28, 2)) AS BlockedAmount
    FROM stock_weekly
    GROUP BY materialnumber_matnr, materialtext_maktx, baseunitofmeasure_meins, weekenddate, safetystock_eisbe
),
obsolete AS (
    SELECT DISTINCT monthenddate, materialnumber_matnr
    FROM stock_monthly
    WHERE monthenddate >= DATE '2024-12-30' AND totalconsumptionquantity = 0 AND quantitymonthlycumulative > 0
)
SELECT p.materialnumber_matnr AS MaterialNumber,
       p.materialtext_maktx AS Description,
       o.materialnumber_matnr AS ObsoleteStock,
       p.StockInHand, p.BlockedQty,
       p.baseunitofmeasure_meins AS Unit,
       p.AmountInHand, p.BlockedAmount,
       p.weekenddate AS currentdate,
       p.safetystock_eisbe AS SafetyStockQty,
       CASE WHEN p.StockInHand < p.safetystock_eisbe THEN 'X' ELSE '' END AS CriticalShortageIndicator
FROM pos p
LEFT JOIN obsolete o ON o.materialnumber_matnr = p.materialnumber_matnr
)
SELECT MaterialNumber AS materialnumber, Description AS description, StockInHand AS stockinhand,
       AmountInHand AS amountinhand, currentdate, SafetyStockQty AS safetystockqty,
       BlockedQty AS blockedqty, BlockedAmount AS blockedamount
FROM stock
WHERE CriticalShortageIndicator = 'X'
QUALIFY row_number() OVER (
    PARTITION BY MaterialNumber
    ORDER BY currentdate DESC, Description ASC NULLS FIRST, Unit ASC NULLS FIRST,
             SafetyStockQty ASC NULLS FIRST, ObsoleteStock ASC NULLS FIRST) = 1
