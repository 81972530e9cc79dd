-- Material/plant pairs with stock but no consumption over the month ends after 2024-06-30 up to 2025-06-30.
WITH per_month AS (
    SELECT materialnumber_matnr, plant_werks, monthenddate,
           sum(quantitymonthlycumulative) AS stock, sum(totalconsumptionquantity) AS consumption,
           count(*) - count(totalconsumptionquantity) AS unknown
    FROM stock_monthly
    WHERE monthenddate > DATE '2024-06-30' AND monthenddate <= DATE '2025-06-30'
    GROUP BY ALL
),
last_month AS (
    SELECT materialnumber_matnr, plant_werks, stock AS stock_quantity FROM per_month
    QUALIFY row_number() OVER (PARTITION BY materialnumber_matnr, plant_werks ORDER BY monthenddate DESC) = 1
),
per_pair AS (
    SELECT m.materialnumber_matnr, m.plant_werks, count(*) AS month_ends, sum(m.consumption) AS consumption,
           sum(m.unknown) AS unknown, any_value(l.stock_quantity) AS stock_quantity, max(m.monthenddate) AS last_month_end
    FROM per_month m
    JOIN last_month l ON l.materialnumber_matnr = m.materialnumber_matnr AND l.plant_werks = m.plant_werks
    GROUP BY m.materialnumber_matnr, m.plant_werks
),
weekly AS (
    SELECT materialnumber_matnr, plant_werks, weekenddate,
           sum(CASE WHEN stockcharacteristic = 'Unrestricted' THEN amountweeklycumulative END) AS amount
    FROM stock_weekly WHERE weekenddate <= DATE '2025-06-30'
    GROUP BY ALL
),
latest AS (
    SELECT materialnumber_matnr, plant_werks, amount AS stock_value FROM weekly
    QUALIFY row_number() OVER (PARTITION BY materialnumber_matnr, plant_werks ORDER BY weekenddate DESC) = 1
)
SELECT p.materialnumber_matnr, p.plant_werks, p.last_month_end, p.month_ends,
       CAST(p.stock_quantity AS DECIMAL(28, 3)) AS stock_quantity, CAST(l.stock_value AS DECIMAL(28, 2)) AS stock_value
FROM per_pair p
LEFT JOIN latest l ON l.materialnumber_matnr = p.materialnumber_matnr AND l.plant_werks = p.plant_werks
WHERE p.consumption = 0 AND p.unknown = 0 AND p.stock_quantity > 0
