-- Daily overdue count, mean age and amount, with the change from the previous day that had any.
WITH status_rows AS (
WITH days AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2025-04-13', TIMESTAMP '2025-05-03', INTERVAL 1 DAY)) AS DATE) AS d
),
status AS (
    SELECT d.d AS calendar_date, i.invoice_id, i.posting_date, i.clearing_date, i.amount,
           coalesce(i.net_due_date < d.d AND (i.clearing_document IS NULL OR i.clearing_date >= d.d), false) AS outstanding,
           i.net_due_date
    FROM days d JOIN ar_invoices i ON i.posting_date <= d.d
)
SELECT calendar_date, invoice_id AS Invoice_ID, posting_date AS Posting_date, clearing_date AS Clearing_date,
       amount AS Amount, outstanding AS IsOutstandingOnDate,
       CAST(CASE WHEN outstanding THEN date_diff('day', net_due_date, calendar_date) ELSE 0 END AS INTEGER) AS Invoice_Age_Days
FROM status
), daily AS (
    SELECT calendar_date,
           count(DISTINCT Invoice_ID) AS Number_of_Outstanding_Invoices,
           avg(CAST(Invoice_Age_Days AS DOUBLE)) AS Average_Outstanding_Age,
           CAST(sum(Amount) AS DECIMAL(28, 2)) AS Total_Outstanding_Amount
    FROM status_rows WHERE IsOutstandingOnDate GROUP BY calendar_date
)
SELECT calendar_date, Number_of_Outstanding_Invoices, Average_Outstanding_Age, Total_Outstanding_Amount,
       lag(Average_Outstanding_Age) OVER (ORDER BY calendar_date) AS Previous_Day_Average_Age,
       Average_Outstanding_Age - lag(Average_Outstanding_Age) OVER (ORDER BY calendar_date) AS Change_In_Average_Age
FROM daily
