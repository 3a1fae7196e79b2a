-- Values that break the NOT NULL and length rules of the snapshot tables (DuckDB).
SELECT 'cities' AS table_name, 'city_id' AS column_name, 'not_null' AS rule, CAST(city_id AS BIGINT) AS row_id FROM cities WHERE city_id IS NULL
UNION ALL
SELECT 'cities' AS table_name, 'city_name' AS column_name, 'not_null' AS rule, CAST(city_id AS BIGINT) AS row_id FROM cities WHERE city_name IS NULL
UNION ALL
SELECT 'cities', 'city_name', 'too_long', CAST(city_id AS BIGINT) FROM cities WHERE length(city_name) > 100
UNION ALL
SELECT 'cities' AS table_name, 'state_abbr' AS column_name, 'not_null' AS rule, CAST(city_id AS BIGINT) AS row_id FROM cities WHERE state_abbr IS NULL
UNION ALL
SELECT 'cities', 'state_abbr', 'too_long', CAST(city_id AS BIGINT) FROM cities WHERE length(state_abbr) > 10
UNION ALL
SELECT 'cities' AS table_name, 'state_name' AS column_name, 'not_null' AS rule, CAST(city_id AS BIGINT) AS row_id FROM cities WHERE state_name IS NULL
UNION ALL
SELECT 'cities', 'state_name', 'too_long', CAST(city_id AS BIGINT) FROM cities WHERE length(state_name) > 100
UNION ALL
SELECT 'offices' AS table_name, 'office_id' AS column_name, 'not_null' AS rule, CAST(office_id AS BIGINT) AS row_id FROM offices WHERE office_id IS NULL
UNION ALL
SELECT 'offices' AS table_name, 'office_name' AS column_name, 'not_null' AS rule, CAST(office_id AS BIGINT) AS row_id FROM offices WHERE office_name IS NULL
UNION ALL
SELECT 'offices', 'office_name', 'too_long', CAST(office_id AS BIGINT) FROM offices WHERE length(office_name) > 150
UNION ALL
SELECT 'offices' AS table_name, 'address' AS column_name, 'not_null' AS rule, CAST(office_id AS BIGINT) AS row_id FROM offices WHERE address IS NULL
UNION ALL
SELECT 'offices', 'address', 'too_long', CAST(office_id AS BIGINT) FROM offices WHERE length(address) > 255
UNION ALL
SELECT 'offices' AS table_name, 'city_id' AS column_name, 'not_null' AS rule, CAST(office_id AS BIGINT) AS row_id FROM offices WHERE city_id IS NULL
UNION ALL
SELECT 'offices' AS table_name, 'zip_code' AS column_name, 'not_null' AS rule, CAST(office_id AS BIGINT) AS row_id FROM offices WHERE zip_code IS NULL
UNION ALL
SELECT 'offices', 'zip_code', 'too_long', CAST(office_id AS BIGINT) FROM offices WHERE length(zip_code) > 20
UNION ALL
SELECT 'offices', 'phone', 'too_long', CAST(office_id AS BIGINT) FROM offices WHERE length(phone) > 50
UNION ALL
SELECT 'offices', 'email', 'too_long', CAST(office_id AS BIGINT) FROM offices WHERE length(email) > 150
UNION ALL
SELECT 'agents' AS table_name, 'agent_id' AS column_name, 'not_null' AS rule, CAST(agent_id AS BIGINT) AS row_id FROM agents WHERE agent_id IS NULL
UNION ALL
SELECT 'agents' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, CAST(agent_id AS BIGINT) AS row_id FROM agents WHERE first_name IS NULL
UNION ALL
SELECT 'agents', 'first_name', 'too_long', CAST(agent_id AS BIGINT) FROM agents WHERE length(first_name) > 100
UNION ALL
SELECT 'agents' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, CAST(agent_id AS BIGINT) AS row_id FROM agents WHERE last_name IS NULL
UNION ALL
SELECT 'agents', 'last_name', 'too_long', CAST(agent_id AS BIGINT) FROM agents WHERE length(last_name) > 100
UNION ALL
SELECT 'agents' AS table_name, 'email' AS column_name, 'not_null' AS rule, CAST(agent_id AS BIGINT) AS row_id FROM agents WHERE email IS NULL
UNION ALL
SELECT 'agents', 'email', 'too_long', CAST(agent_id AS BIGINT) FROM agents WHERE length(email) > 150
UNION ALL
SELECT 'agents', 'phone', 'too_long', CAST(agent_id AS BIGINT) FROM agents WHERE length(phone) > 50
UNION ALL
SELECT 'agents' AS table_name, 'office_id' AS column_name, 'not_null' AS rule, CAST(agent_id AS BIGINT) AS row_id FROM agents WHERE office_id IS NULL
UNION ALL
SELECT 'client_accounts' AS table_name, 'client_id' AS column_name, 'not_null' AS rule, CAST(client_id AS BIGINT) AS row_id FROM client_accounts WHERE client_id IS NULL
UNION ALL
SELECT 'client_accounts' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, CAST(client_id AS BIGINT) AS row_id FROM client_accounts WHERE first_name IS NULL
UNION ALL
SELECT 'client_accounts', 'first_name', 'too_long', CAST(client_id AS BIGINT) FROM client_accounts WHERE length(first_name) > 100
UNION ALL
SELECT 'client_accounts' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, CAST(client_id AS BIGINT) AS row_id FROM client_accounts WHERE last_name IS NULL
UNION ALL
SELECT 'client_accounts', 'last_name', 'too_long', CAST(client_id AS BIGINT) FROM client_accounts WHERE length(last_name) > 100
UNION ALL
SELECT 'client_accounts' AS table_name, 'email' AS column_name, 'not_null' AS rule, CAST(client_id AS BIGINT) AS row_id FROM client_accounts WHERE email IS NULL
UNION ALL
SELECT 'client_accounts', 'email', 'too_long', CAST(client_id AS BIGINT) FROM client_accounts WHERE length(email) > 150
UNION ALL
SELECT 'client_accounts', 'phone', 'too_long', CAST(client_id AS BIGINT) FROM client_accounts WHERE length(phone) > 50
UNION ALL
SELECT 'client_accounts', 'client_type', 'too_long', CAST(client_id AS BIGINT) FROM client_accounts WHERE length(client_type) > 50
UNION ALL
SELECT 'homes' AS table_name, 'property_id' AS column_name, 'not_null' AS rule, CAST(property_id AS BIGINT) AS row_id FROM homes WHERE property_id IS NULL
UNION ALL
SELECT 'homes' AS table_name, 'address' AS column_name, 'not_null' AS rule, CAST(property_id AS BIGINT) AS row_id FROM homes WHERE address IS NULL
UNION ALL
SELECT 'homes', 'address', 'too_long', CAST(property_id AS BIGINT) FROM homes WHERE length(address) > 255
UNION ALL
SELECT 'homes' AS table_name, 'neighborhood_name' AS column_name, 'not_null' AS rule, CAST(property_id AS BIGINT) AS row_id FROM homes WHERE neighborhood_name IS NULL
UNION ALL
SELECT 'homes', 'neighborhood_name', 'too_long', CAST(property_id AS BIGINT) FROM homes WHERE length(neighborhood_name) > 100
UNION ALL
SELECT 'homes' AS table_name, 'city_id' AS column_name, 'not_null' AS rule, CAST(property_id AS BIGINT) AS row_id FROM homes WHERE city_id IS NULL
UNION ALL
SELECT 'homes' AS table_name, 'zip_code' AS column_name, 'not_null' AS rule, CAST(property_id AS BIGINT) AS row_id FROM homes WHERE zip_code IS NULL
UNION ALL
SELECT 'homes', 'zip_code', 'too_long', CAST(property_id AS BIGINT) FROM homes WHERE length(zip_code) > 20
UNION ALL
SELECT 'homes' AS table_name, 'property_type' AS column_name, 'not_null' AS rule, CAST(property_id AS BIGINT) AS row_id FROM homes WHERE property_type IS NULL
UNION ALL
SELECT 'homes', 'property_type', 'too_long', CAST(property_id AS BIGINT) FROM homes WHERE length(property_type) > 50
UNION ALL
SELECT 'homes' AS table_name, 'bedrooms' AS column_name, 'not_null' AS rule, CAST(property_id AS BIGINT) AS row_id FROM homes WHERE bedrooms IS NULL
UNION ALL
SELECT 'homes' AS table_name, 'bathrooms' AS column_name, 'not_null' AS rule, CAST(property_id AS BIGINT) AS row_id FROM homes WHERE bathrooms IS NULL
UNION ALL
SELECT 'homes' AS table_name, 'sqft' AS column_name, 'not_null' AS rule, CAST(property_id AS BIGINT) AS row_id FROM homes WHERE sqft IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'listing_id' AS column_name, 'not_null' AS rule, CAST(listing_id AS BIGINT) AS row_id FROM listings WHERE listing_id IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'property_id' AS column_name, 'not_null' AS rule, CAST(listing_id AS BIGINT) AS row_id FROM listings WHERE property_id IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'seller_client_id' AS column_name, 'not_null' AS rule, CAST(listing_id AS BIGINT) AS row_id FROM listings WHERE seller_client_id IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'agent_id' AS column_name, 'not_null' AS rule, CAST(listing_id AS BIGINT) AS row_id FROM listings WHERE agent_id IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'service_type' AS column_name, 'not_null' AS rule, CAST(listing_id AS BIGINT) AS row_id FROM listings WHERE service_type IS NULL
UNION ALL
SELECT 'listings', 'service_type', 'too_long', CAST(listing_id AS BIGINT) FROM listings WHERE length(service_type) > 50
UNION ALL
SELECT 'listings' AS table_name, 'asking_price' AS column_name, 'not_null' AS rule, CAST(listing_id AS BIGINT) AS row_id FROM listings WHERE asking_price IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'list_date' AS column_name, 'not_null' AS rule, CAST(listing_id AS BIGINT) AS row_id FROM listings WHERE list_date IS NULL
UNION ALL
SELECT 'listings' AS table_name, 'status' AS column_name, 'not_null' AS rule, CAST(listing_id AS BIGINT) AS row_id FROM listings WHERE status IS NULL
UNION ALL
SELECT 'listings', 'status', 'too_long', CAST(listing_id AS BIGINT) FROM listings WHERE length(status) > 50
UNION ALL
SELECT 'deals' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule, CAST(transaction_id AS BIGINT) AS row_id FROM deals WHERE transaction_id IS NULL
UNION ALL
SELECT 'deals' AS table_name, 'listing_id' AS column_name, 'not_null' AS rule, CAST(transaction_id AS BIGINT) AS row_id FROM deals WHERE listing_id IS NULL
UNION ALL
SELECT 'deals' AS table_name, 'buyer_client_id' AS column_name, 'not_null' AS rule, CAST(transaction_id AS BIGINT) AS row_id FROM deals WHERE buyer_client_id IS NULL
UNION ALL
SELECT 'deals' AS table_name, 'closing_agent_id' AS column_name, 'not_null' AS rule, CAST(transaction_id AS BIGINT) AS row_id FROM deals WHERE closing_agent_id IS NULL
UNION ALL
SELECT 'deals' AS table_name, 'agreed_price' AS column_name, 'not_null' AS rule, CAST(transaction_id AS BIGINT) AS row_id FROM deals WHERE agreed_price IS NULL
UNION ALL
SELECT 'deals' AS table_name, 'closing_date' AS column_name, 'not_null' AS rule, CAST(transaction_id AS BIGINT) AS row_id FROM deals WHERE closing_date IS NULL
UNION ALL
SELECT 'deals' AS table_name, 'status' AS column_name, 'not_null' AS rule, CAST(transaction_id AS BIGINT) AS row_id FROM deals WHERE status IS NULL
UNION ALL
SELECT 'deals', 'status', 'too_long', CAST(transaction_id AS BIGINT) FROM deals WHERE length(status) > 50
UNION ALL
SELECT 'revenues' AS table_name, 'revenue_id' AS column_name, 'not_null' AS rule, CAST(revenue_id AS BIGINT) AS row_id FROM revenues WHERE revenue_id IS NULL
UNION ALL
SELECT 'revenues' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule, CAST(revenue_id AS BIGINT) AS row_id FROM revenues WHERE transaction_id IS NULL
UNION ALL
SELECT 'revenues' AS table_name, 'amount' AS column_name, 'not_null' AS rule, CAST(revenue_id AS BIGINT) AS row_id FROM revenues WHERE amount IS NULL
UNION ALL
SELECT 'revenues' AS table_name, 'revenue_date' AS column_name, 'not_null' AS rule, CAST(revenue_id AS BIGINT) AS row_id FROM revenues WHERE revenue_date IS NULL
UNION ALL
SELECT 'expenses' AS table_name, 'expense_id' AS column_name, 'not_null' AS rule, CAST(expense_id AS BIGINT) AS row_id FROM expenses WHERE expense_id IS NULL
UNION ALL
SELECT 'expenses' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule, CAST(expense_id AS BIGINT) AS row_id FROM expenses WHERE transaction_id IS NULL
UNION ALL
SELECT 'expenses' AS table_name, 'category_name' AS column_name, 'not_null' AS rule, CAST(expense_id AS BIGINT) AS row_id FROM expenses WHERE category_name IS NULL
UNION ALL
SELECT 'expenses', 'category_name', 'too_long', CAST(expense_id AS BIGINT) FROM expenses WHERE length(category_name) > 100
UNION ALL
SELECT 'expenses' AS table_name, 'amount' AS column_name, 'not_null' AS rule, CAST(expense_id AS BIGINT) AS row_id FROM expenses WHERE amount IS NULL
UNION ALL
SELECT 'expenses' AS table_name, 'expense_date' AS column_name, 'not_null' AS rule, CAST(expense_id AS BIGINT) AS row_id FROM expenses WHERE expense_date IS NULL
UNION ALL
SELECT 'open_houses' AS table_name, 'open_house_id' AS column_name, 'not_null' AS rule, CAST(open_house_id AS BIGINT) AS row_id FROM open_houses WHERE open_house_id IS NULL
UNION ALL
SELECT 'open_houses' AS table_name, 'listing_id' AS column_name, 'not_null' AS rule, CAST(open_house_id AS BIGINT) AS row_id FROM open_houses WHERE listing_id IS NULL
UNION ALL
SELECT 'open_houses' AS table_name, 'agent_id' AS column_name, 'not_null' AS rule, CAST(open_house_id AS BIGINT) AS row_id FROM open_houses WHERE agent_id IS NULL
UNION ALL
SELECT 'open_houses' AS table_name, 'start_time' AS column_name, 'not_null' AS rule, CAST(open_house_id AS BIGINT) AS row_id FROM open_houses WHERE start_time IS NULL
UNION ALL
SELECT 'open_houses' AS table_name, 'end_time' AS column_name, 'not_null' AS rule, CAST(open_house_id AS BIGINT) AS row_id FROM open_houses WHERE end_time IS NULL
UNION ALL
SELECT 'school_links' AS table_name, 'proximity_id' AS column_name, 'not_null' AS rule, CAST(proximity_id AS BIGINT) AS row_id FROM school_links WHERE proximity_id IS NULL
UNION ALL
SELECT 'school_links' AS table_name, 'property_id' AS column_name, 'not_null' AS rule, CAST(proximity_id AS BIGINT) AS row_id FROM school_links WHERE property_id IS NULL
UNION ALL
SELECT 'school_links' AS table_name, 'school_id' AS column_name, 'not_null' AS rule, CAST(proximity_id AS BIGINT) AS row_id FROM school_links WHERE school_id IS NULL
UNION ALL
SELECT 'school_links' AS table_name, 'school_name' AS column_name, 'not_null' AS rule, CAST(proximity_id AS BIGINT) AS row_id FROM school_links WHERE school_name IS NULL
UNION ALL
SELECT 'school_links', 'school_name', 'too_long', CAST(proximity_id AS BIGINT) FROM school_links WHERE length(school_name) > 150
UNION ALL
SELECT 'school_links' AS table_name, 'school_level' AS column_name, 'not_null' AS rule, CAST(proximity_id AS BIGINT) AS row_id FROM school_links WHERE school_level IS NULL
UNION ALL
SELECT 'school_links', 'school_level', 'too_long', CAST(proximity_id AS BIGINT) FROM school_links WHERE length(school_level) > 50
