-- Closed deals whose booked revenue isn't the commission of the listing's service (DuckDB).
WITH expected AS (
    SELECT d.transaction_id, d.closing_agent_id,
           CAST(d.agreed_price * CAST(CASE l.service_type WHEN 'Sell' THEN 0.05 WHEN 'Buy' THEN 0.025 WHEN 'Lease' THEN 0.15 END AS DECIMAL(4,3))
                AS DECIMAL(12,2)) AS expected_amount
    FROM deals d JOIN listings l USING (listing_id)
    WHERE d.status = 'Closed' AND l.service_type IN ('Sell', 'Buy', 'Lease')),
booked AS (SELECT transaction_id, sum(amount) AS amount FROM revenues GROUP BY transaction_id)
SELECT e.transaction_id, e.closing_agent_id, e.expected_amount,
       CAST(coalesce(b.amount, 0) AS DECIMAL(22,2)) AS booked_amount,
       CAST(coalesce(b.amount, 0) - e.expected_amount AS DECIMAL(22,2)) AS difference
FROM expected e LEFT JOIN booked b USING (transaction_id)
WHERE coalesce(b.amount, 0) <> e.expected_amount
