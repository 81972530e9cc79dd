-- A copy of the monthly stock with every monthly stock row appended once more.
SELECT * FROM stock_monthly
UNION ALL
SELECT * FROM stock_monthly
