-- Stock and consumption per month end and material over recent snapshots without consumption.
SELECT monthenddate, materialnumber_matnr,
       CAST(sum(quantitymonthlycumulative) AS DECIMAL(28, 3)) AS stock_quantity,
       CAST(sum(totalconsumptionquantity) AS DECIMAL(28, 3)) AS consumption_quantity
FROM stock_monthly
WHERE monthenddate >= DATE '2024-12-30' AND totalconsumptionquantity = 0
GROUP BY monthenddate, materialnumber_matnr
