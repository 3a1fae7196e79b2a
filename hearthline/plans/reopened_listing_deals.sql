-- Listings back on the market that still carry a closed deal (DuckDB).
SELECT l.listing_id, l.status AS listing_status, d.transaction_id, d.closing_date
FROM listings l JOIN deals d ON d.listing_id = l.listing_id AND d.status = 'Closed'
WHERE l.status NOT IN ('Sold', 'Rented')
