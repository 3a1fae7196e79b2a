-- The seeded lookup rows with ids in natural-key order per dimension (DuckDB).
WITH seeds AS (
    SELECT DISTINCT 'state' AS dimension, state_abbr AS natural_key, CAST(NULL AS DECIMAL(5,2)) AS value FROM cities
    UNION ALL
    SELECT DISTINCT 'city', city_name || '|' || state_abbr, CAST(NULL AS DECIMAL(5,2)) FROM cities
    UNION ALL
    SELECT * FROM (VALUES ('service', 'Sell', CAST(5.00 AS DECIMAL(5,2))), ('service', 'Buy', CAST(2.50 AS DECIMAL(5,2))),
                          ('service', 'Lease', CAST(15.00 AS DECIMAL(5,2))))
    UNION ALL
    SELECT DISTINCT 'property_type', property_type, CAST(NULL AS DECIMAL(5,2)) FROM homes
    UNION ALL
    SELECT DISTINCT 'expense_category', category_name, CAST(NULL AS DECIMAL(5,2)) FROM expenses)
SELECT dimension, natural_key, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY natural_key) AS BIGINT) AS id
FROM seeds
