-- Overdue receivables per company and age bucket on 2025-06-30.
WITH overdue AS (
    SELECT companycode, invoice_id, amount, date_diff('day', net_due_date, DATE '2025-06-30') AS age
    FROM ar_invoices
    WHERE posting_date <= DATE '2025-06-30'
      AND net_due_date < DATE '2025-06-30'
      AND (clearing_document IS NULL OR clearing_date >= DATE '2025-06-30')
)
SELECT companycode,
       CASE WHEN age BETWEEN 1 AND 30 THEN '001-030'
            WHEN age BETWEEN 31 AND 60 THEN '031-060'
            WHEN age BETWEEN 61 AND 90 THEN '061-090'
            ELSE '091+' END AS age_bucket,
       count(DISTINCT invoice_id) AS overdue_invoices,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS overdue_amount
FROM overdue
GROUP BY ALL
