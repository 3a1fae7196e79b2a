-- Closed deals missing revenue or expenses, and unclosed deals with ledger rows (DuckDB).
WITH r AS (SELECT transaction_id, COUNT(*) AS n FROM revenues GROUP BY transaction_id),
e AS (SELECT transaction_id, COUNT(*) AS n FROM expenses GROUP BY transaction_id),
rows AS (
    SELECT d.transaction_id, d.status, CAST(COALESCE(r.n, 0) AS BIGINT) AS revenue_rows,
           CAST(COALESCE(e.n, 0) AS BIGINT) AS expense_rows
    FROM deals d LEFT JOIN r USING (transaction_id) LEFT JOIN e USING (transaction_id))
SELECT * FROM rows
WHERE (status = 'Closed' AND (revenue_rows = 0 OR expense_rows = 0))
   OR (status <> 'Closed' AND (revenue_rows > 0 OR expense_rows > 0))
