-- Foreign ids that point at no parent row (DuckDB).
SELECT 'offices' AS table_name, 'city_id' AS column_name, 'missing_parent' AS rule,
       CAST(office_id AS BIGINT) AS row_id, CAST(city_id AS BIGINT) AS missing_id
FROM offices
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'homes' AS table_name, 'city_id' AS column_name, 'missing_parent' AS rule,
       CAST(property_id AS BIGINT) AS row_id, CAST(city_id AS BIGINT) AS missing_id
FROM homes
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'agents' AS table_name, 'office_id' AS column_name, 'missing_parent' AS rule,
       CAST(agent_id AS BIGINT) AS row_id, CAST(office_id AS BIGINT) AS missing_id
FROM agents
WHERE office_id IS NOT NULL AND office_id NOT IN (SELECT office_id FROM offices WHERE office_id IS NOT NULL)
UNION ALL
SELECT 'client_accounts' AS table_name, 'assigned_agent_id' AS column_name, 'missing_parent' AS rule,
       CAST(client_id AS BIGINT) AS row_id, CAST(assigned_agent_id AS BIGINT) AS missing_id
FROM client_accounts
WHERE assigned_agent_id IS NOT NULL AND assigned_agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)
UNION ALL
SELECT 'listings' AS table_name, 'agent_id' AS column_name, 'missing_parent' AS rule,
       CAST(listing_id AS BIGINT) AS row_id, CAST(agent_id AS BIGINT) AS missing_id
FROM listings
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)
UNION ALL
SELECT 'deals' AS table_name, 'closing_agent_id' AS column_name, 'missing_parent' AS rule,
       CAST(transaction_id AS BIGINT) AS row_id, CAST(closing_agent_id AS BIGINT) AS missing_id
FROM deals
WHERE closing_agent_id IS NOT NULL AND closing_agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)
UNION ALL
SELECT 'open_houses' AS table_name, 'agent_id' AS column_name, 'missing_parent' AS rule,
       CAST(open_house_id AS BIGINT) AS row_id, CAST(agent_id AS BIGINT) AS missing_id
FROM open_houses
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)
UNION ALL
SELECT 'listings' AS table_name, 'seller_client_id' AS column_name, 'missing_parent' AS rule,
       CAST(listing_id AS BIGINT) AS row_id, CAST(seller_client_id AS BIGINT) AS missing_id
FROM listings
WHERE seller_client_id IS NOT NULL AND seller_client_id NOT IN (SELECT client_id FROM client_accounts WHERE client_id IS NOT NULL)
UNION ALL
SELECT 'deals' AS table_name, 'buyer_client_id' AS column_name, 'missing_parent' AS rule,
       CAST(transaction_id AS BIGINT) AS row_id, CAST(buyer_client_id AS BIGINT) AS missing_id
FROM deals
WHERE buyer_client_id IS NOT NULL AND buyer_client_id NOT IN (SELECT client_id FROM client_accounts WHERE client_id IS NOT NULL)
UNION ALL
SELECT 'listings' AS table_name, 'property_id' AS column_name, 'missing_parent' AS rule,
       CAST(listing_id AS BIGINT) AS row_id, CAST(property_id AS BIGINT) AS missing_id
FROM listings
WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM homes WHERE property_id IS NOT NULL)
UNION ALL
SELECT 'school_links' AS table_name, 'property_id' AS column_name, 'missing_parent' AS rule,
       CAST(proximity_id AS BIGINT) AS row_id, CAST(property_id AS BIGINT) AS missing_id
FROM school_links
WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM homes WHERE property_id IS NOT NULL)
UNION ALL
SELECT 'deals' AS table_name, 'listing_id' AS column_name, 'missing_parent' AS rule,
       CAST(transaction_id AS BIGINT) AS row_id, CAST(listing_id AS BIGINT) AS missing_id
FROM deals
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)
UNION ALL
SELECT 'open_houses' AS table_name, 'listing_id' AS column_name, 'missing_parent' AS rule,
       CAST(open_house_id AS BIGINT) AS row_id, CAST(listing_id AS BIGINT) AS missing_id
FROM open_houses
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)
UNION ALL
SELECT 'revenues' AS table_name, 'transaction_id' AS column_name, 'missing_parent' AS rule,
       CAST(revenue_id AS BIGINT) AS row_id, CAST(transaction_id AS BIGINT) AS missing_id
FROM revenues
WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM deals WHERE transaction_id IS NOT NULL)
UNION ALL
SELECT 'expenses' AS table_name, 'transaction_id' AS column_name, 'missing_parent' AS rule,
       CAST(expense_id AS BIGINT) AS row_id, CAST(transaction_id AS BIGINT) AS missing_id
FROM expenses
WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM deals WHERE transaction_id IS NOT NULL)
