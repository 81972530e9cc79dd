-- Turnover and days of supply per material over the month ends after 2024-06-30 up to 2025-06-30.
WITH per_month AS (
    SELECT materialnumber_matnr, monthenddate,
           sum(quantitymonthlycumulative) AS stock, sum(totalconsumptionquantity) AS consumption
    FROM stock_monthly
    WHERE monthenddate > DATE '2024-06-30' AND monthenddate <= DATE '2025-06-30'
    GROUP BY ALL
),
per_material AS (
    SELECT materialnumber_matnr, count(*) AS month_ends,
           CAST(sum(consumption) AS DECIMAL(38, 3)) AS consumption_quantity,
           avg(CAST(stock AS DOUBLE)) AS average_stock_quantity
    FROM per_month GROUP BY ALL
)
SELECT materialnumber_matnr, month_ends, consumption_quantity, average_stock_quantity,
       CAST(consumption_quantity AS DOUBLE) / NULLIF(average_stock_quantity, 0) AS turnover,
       365.0 * average_stock_quantity / NULLIF(CAST(consumption_quantity AS DOUBLE), 0) AS days_of_supply
FROM per_material
