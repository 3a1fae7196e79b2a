-- Rows whose primary or natural key occurs more than once (DuckDB).
SELECT 'cities' AS table_name, 'city_id' AS column_names, 'duplicate' AS rule,
       CAST(city_id AS BIGINT) AS row_id
FROM cities
WHERE city_id IS NOT NULL AND (city_id) IN (SELECT (city_id) FROM cities WHERE city_id IS NOT NULL GROUP BY city_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'cities' AS table_name, 'city_name,state_abbr' AS column_names, 'duplicate' AS rule,
       CAST(city_id AS BIGINT) AS row_id
FROM cities
WHERE city_name IS NOT NULL AND state_abbr IS NOT NULL AND (city_name, state_abbr) IN (SELECT (city_name, state_abbr) FROM cities WHERE city_name IS NOT NULL AND state_abbr IS NOT NULL GROUP BY city_name, state_abbr HAVING COUNT(*) > 1)
UNION ALL
SELECT 'offices' AS table_name, 'office_id' AS column_names, 'duplicate' AS rule,
       CAST(office_id AS BIGINT) AS row_id
FROM offices
WHERE office_id IS NOT NULL AND (office_id) IN (SELECT (office_id) FROM offices WHERE office_id IS NOT NULL GROUP BY office_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'offices' AS table_name, 'office_name' AS column_names, 'duplicate' AS rule,
       CAST(office_id AS BIGINT) AS row_id
FROM offices
WHERE office_name IS NOT NULL AND (office_name) IN (SELECT (office_name) FROM offices WHERE office_name IS NOT NULL GROUP BY office_name HAVING COUNT(*) > 1)
UNION ALL
SELECT 'agents' AS table_name, 'agent_id' AS column_names, 'duplicate' AS rule,
       CAST(agent_id AS BIGINT) AS row_id
FROM agents
WHERE agent_id IS NOT NULL AND (agent_id) IN (SELECT (agent_id) FROM agents WHERE agent_id IS NOT NULL GROUP BY agent_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'agents' AS table_name, 'email' AS column_names, 'duplicate' AS rule,
       CAST(agent_id AS BIGINT) AS row_id
FROM agents
WHERE email IS NOT NULL AND (email) IN (SELECT (email) FROM agents WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
UNION ALL
SELECT 'client_accounts' AS table_name, 'client_id' AS column_names, 'duplicate' AS rule,
       CAST(client_id AS BIGINT) AS row_id
FROM client_accounts
WHERE client_id IS NOT NULL AND (client_id) IN (SELECT (client_id) FROM client_accounts WHERE client_id IS NOT NULL GROUP BY client_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'client_accounts' AS table_name, 'email' AS column_names, 'duplicate' AS rule,
       CAST(client_id AS BIGINT) AS row_id
FROM client_accounts
WHERE email IS NOT NULL AND (email) IN (SELECT (email) FROM client_accounts WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
UNION ALL
SELECT 'homes' AS table_name, 'property_id' AS column_names, 'duplicate' AS rule,
       CAST(property_id AS BIGINT) AS row_id
FROM homes
WHERE property_id IS NOT NULL AND (property_id) IN (SELECT (property_id) FROM homes WHERE property_id IS NOT NULL GROUP BY property_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'homes' AS table_name, 'address,zip_code' AS column_names, 'duplicate' AS rule,
       CAST(property_id AS BIGINT) AS row_id
FROM homes
WHERE address IS NOT NULL AND zip_code IS NOT NULL AND (address, zip_code) IN (SELECT (address, zip_code) FROM homes WHERE address IS NOT NULL AND zip_code IS NOT NULL GROUP BY address, zip_code HAVING COUNT(*) > 1)
UNION ALL
SELECT 'listings' AS table_name, 'listing_id' AS column_names, 'duplicate' AS rule,
       CAST(listing_id AS BIGINT) AS row_id
FROM listings
WHERE listing_id IS NOT NULL AND (listing_id) IN (SELECT (listing_id) FROM listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'listings' AS table_name, 'property_id,list_date' AS column_names, 'duplicate' AS rule,
       CAST(listing_id AS BIGINT) AS row_id
FROM listings
WHERE property_id IS NOT NULL AND list_date IS NOT NULL AND (property_id, list_date) IN (SELECT (property_id, list_date) FROM listings WHERE property_id IS NOT NULL AND list_date IS NOT NULL GROUP BY property_id, list_date HAVING COUNT(*) > 1)
UNION ALL
SELECT 'deals' AS table_name, 'transaction_id' AS column_names, 'duplicate' AS rule,
       CAST(transaction_id AS BIGINT) AS row_id
FROM deals
WHERE transaction_id IS NOT NULL AND (transaction_id) IN (SELECT (transaction_id) FROM deals WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'deals' AS table_name, 'listing_id' AS column_names, 'duplicate' AS rule,
       CAST(transaction_id AS BIGINT) AS row_id
FROM deals
WHERE listing_id IS NOT NULL AND (listing_id) IN (SELECT (listing_id) FROM deals WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'revenues' AS table_name, 'revenue_id' AS column_names, 'duplicate' AS rule,
       CAST(revenue_id AS BIGINT) AS row_id
FROM revenues
WHERE revenue_id IS NOT NULL AND (revenue_id) IN (SELECT (revenue_id) FROM revenues WHERE revenue_id IS NOT NULL GROUP BY revenue_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'revenues' AS table_name, 'transaction_id' AS column_names, 'duplicate' AS rule,
       CAST(revenue_id AS BIGINT) AS row_id
FROM revenues
WHERE transaction_id IS NOT NULL AND (transaction_id) IN (SELECT (transaction_id) FROM revenues WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'expenses' AS table_name, 'expense_id' AS column_names, 'duplicate' AS rule,
       CAST(expense_id AS BIGINT) AS row_id
FROM expenses
WHERE expense_id IS NOT NULL AND (expense_id) IN (SELECT (expense_id) FROM expenses WHERE expense_id IS NOT NULL GROUP BY expense_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'expenses' AS table_name, 'transaction_id,category_name' AS column_names, 'duplicate' AS rule,
       CAST(expense_id AS BIGINT) AS row_id
FROM expenses
WHERE transaction_id IS NOT NULL AND category_name IS NOT NULL AND (transaction_id, category_name) IN (SELECT (transaction_id, category_name) FROM expenses WHERE transaction_id IS NOT NULL AND category_name IS NOT NULL GROUP BY transaction_id, category_name HAVING COUNT(*) > 1)
UNION ALL
SELECT 'open_houses' AS table_name, 'open_house_id' AS column_names, 'duplicate' AS rule,
       CAST(open_house_id AS BIGINT) AS row_id
FROM open_houses
WHERE open_house_id IS NOT NULL AND (open_house_id) IN (SELECT (open_house_id) FROM open_houses WHERE open_house_id IS NOT NULL GROUP BY open_house_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'open_houses' AS table_name, 'listing_id,start_time' AS column_names, 'duplicate' AS rule,
       CAST(open_house_id AS BIGINT) AS row_id
FROM open_houses
WHERE listing_id IS NOT NULL AND start_time IS NOT NULL AND (listing_id, start_time) IN (SELECT (listing_id, start_time) FROM open_houses WHERE listing_id IS NOT NULL AND start_time IS NOT NULL GROUP BY listing_id, start_time HAVING COUNT(*) > 1)
UNION ALL
SELECT 'school_links' AS table_name, 'proximity_id' AS column_names, 'duplicate' AS rule,
       CAST(proximity_id AS BIGINT) AS row_id
FROM school_links
WHERE proximity_id IS NOT NULL AND (proximity_id) IN (SELECT (proximity_id) FROM school_links WHERE proximity_id IS NOT NULL GROUP BY proximity_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'school_links' AS table_name, 'property_id,school_id' AS column_names, 'duplicate' AS rule,
       CAST(proximity_id AS BIGINT) AS row_id
FROM school_links
WHERE property_id IS NOT NULL AND school_id IS NOT NULL AND (property_id, school_id) IN (SELECT (property_id, school_id) FROM school_links WHERE property_id IS NOT NULL AND school_id IS NOT NULL GROUP BY property_id, school_id HAVING COUNT(*) > 1)
