WITH sale AS (
    SELECT l.listing_id, l.status, h.*
    FROM listings l JOIN homes h USING (property_id)
    WHERE l.service_type IN ('Sell', 'Buy') AND h.sqft > 0
), ranked AS (
    SELECT s.listing_id, d.transaction_id, abs(s.sqft - c.sqft) AS sqft_difference,
           CAST(round(CAST(d.agreed_price AS DECIMAL(38, 12)) / c.sqft, 2) AS DECIMAL(14, 2)) AS price_per_sqft,
           row_number() OVER (PARTITION BY s.listing_id
                              ORDER BY abs(s.sqft - c.sqft), d.closing_date DESC NULLS LAST, d.transaction_id) AS comp_rank
    FROM sale s
    JOIN sale c ON c.neighborhood_name = s.neighborhood_name AND c.city_id = s.city_id
               AND c.property_type = s.property_type AND c.property_id <> s.property_id
    JOIN deals d ON d.listing_id = c.listing_id AND d.status = 'Closed'
    WHERE s.status = 'Active'
)
SELECT listing_id, CAST(comp_rank AS INTEGER) AS comp_rank, transaction_id, sqft_difference, price_per_sqft
FROM ranked WHERE comp_rank <= 5
