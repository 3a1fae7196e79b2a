-- Missing, blank, invalid and distinct values of each feed column over distinct lines (DuckDB).
WITH cleaned AS (
    SELECT *, CASE WHEN coalesce(regexp_full_match(regexp_replace(replace(replace(asking_price, '$', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(regexp_replace(replace(replace(asking_price, '$', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DECIMAL(38,2)) ELSE CAST(0 AS DECIMAL(38,2)) END AS asking_clean,
              CASE WHEN coalesce(regexp_full_match(regexp_replace(replace(replace(closed_price, '$', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(regexp_replace(replace(replace(closed_price, '$', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DECIMAL(38,2)) ELSE CAST(0 AS DECIMAL(38,2)) END AS closed_clean,
              CASE WHEN upper(regexp_replace(state_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('NY', 'NEW YORK') THEN 'NY' WHEN upper(regexp_replace(state_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('NJ', 'NEW JERSEY') THEN 'NJ' WHEN upper(regexp_replace(state_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('CT', 'CONNECTICUT') THEN 'CT' ELSE 'NY' END AS state_clean
    FROM listing_feed),
checked AS (
    SELECT *,
           (coalesce(regexp_full_match(regexp_replace(raw_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?[0-9]+'), false) AND TRY_CAST(regexp_replace(raw_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS BIGINT) IS NOT NULL) AS ok_raw_id,
           (coalesce(regexp_full_match(regexp_replace(bedrooms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?[0-9]+'), false) AND TRY_CAST(regexp_replace(bedrooms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS INTEGER) IS NOT NULL) AS ok_bedrooms,
           (coalesce(regexp_full_match(regexp_replace(sqft, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?[0-9]+'), false) AND TRY_CAST(regexp_replace(sqft, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS INTEGER) IS NOT NULL) AS ok_sqft,
           (coalesce(regexp_full_match(regexp_replace(bathrooms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND TRY_CAST(regexp_replace(bathrooms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DECIMAL(3,1)) IS NOT NULL) AS ok_bathrooms,
           (coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AND TRY_CAST(transaction_date AS DATE) IS NOT NULL) AS ok_transaction_date,
           (asking_clean IS NOT NULL AND TRY_CAST(asking_clean AS DECIMAL(12,2)) IS NOT NULL) AS ok_asking_price,
           (closed_clean IS NOT NULL AND TRY_CAST(closed_clean AS DECIMAL(12,2)) IS NOT NULL) AS ok_closed_price,
           coalesce(length(property_address) <= 255, true) AS ok_property_address,
           coalesce(length(city_name) <= 100, true) AS ok_city_name,
           coalesce(length(zip_code) <= 20, true) AS ok_zip_code,
           coalesce(length(neighborhood_name) <= 100, true) AS ok_neighborhood_name,
           coalesce(length(property_type) <= 50, true) AS ok_property_type,
           coalesce(length(status) <= 50, true) AS ok_status,
           coalesce(length(agent_full_name) <= 150, true) AS ok_agent_full_name,
           coalesce(length(agent_email) <= 150, true) AS ok_agent_email,
           coalesce(length(agent_phone) <= 50, true) AS ok_agent_phone,
           coalesce(length(office_name) <= 150, true) AS ok_office_name,
           coalesce(length(client_full_name) <= 150, true) AS ok_client_full_name,
           coalesce(length(client_email) <= 150, true) AS ok_client_email,
           coalesce(length(client_phone) <= 50, true) AS ok_client_phone,
           coalesce(length(client_type) <= 50, true) AS ok_client_type,
           coalesce(length(service_type) <= 50, true) AS ok_service_type
    FROM cleaned),
validated AS (SELECT *, list_sort(list_filter([CASE WHEN NOT ok_raw_id THEN 'raw_id' END, CASE WHEN NOT ok_bedrooms THEN 'bedrooms' END, CASE WHEN NOT ok_sqft THEN 'sqft' END, CASE WHEN NOT ok_bathrooms THEN 'bathrooms' END, CASE WHEN NOT ok_transaction_date THEN 'transaction_date' END, CASE WHEN NOT ok_asking_price THEN 'asking_price' END, CASE WHEN NOT ok_closed_price THEN 'closed_price' END, CASE WHEN NOT ok_property_address THEN 'property_address' END, CASE WHEN NOT ok_city_name THEN 'city_name' END, CASE WHEN NOT ok_zip_code THEN 'zip_code' END, CASE WHEN NOT ok_neighborhood_name THEN 'neighborhood_name' END, CASE WHEN NOT ok_property_type THEN 'property_type' END, CASE WHEN NOT ok_status THEN 'status' END, CASE WHEN NOT ok_agent_full_name THEN 'agent_full_name' END, CASE WHEN NOT ok_agent_email THEN 'agent_email' END, CASE WHEN NOT ok_agent_phone THEN 'agent_phone' END, CASE WHEN NOT ok_office_name THEN 'office_name' END, CASE WHEN NOT ok_client_full_name THEN 'client_full_name' END, CASE WHEN NOT ok_client_email THEN 'client_email' END, CASE WHEN NOT ok_client_phone THEN 'client_phone' END, CASE WHEN NOT ok_client_type THEN 'client_type' END, CASE WHEN NOT ok_service_type THEN 'service_type' END], lambda x: x IS NOT NULL)) AS failed_columns FROM checked),
lines AS (SELECT * FROM validated QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1)
    SELECT 'raw_id' AS column_name,
           CAST(count(*) FILTER (WHERE raw_id IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(raw_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE raw_id IS NOT NULL AND regexp_replace(raw_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_raw_id) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT raw_id) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'property_address' AS column_name,
           CAST(count(*) FILTER (WHERE property_address IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(property_address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE property_address IS NOT NULL AND regexp_replace(property_address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_property_address) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT property_address) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'city_name' AS column_name,
           CAST(count(*) FILTER (WHERE city_name IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(city_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE city_name IS NOT NULL AND regexp_replace(city_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_city_name) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT city_name) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'state_code' AS column_name,
           CAST(count(*) FILTER (WHERE state_code IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(state_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE state_code IS NOT NULL AND regexp_replace(state_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND false) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT state_code) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'zip_code' AS column_name,
           CAST(count(*) FILTER (WHERE zip_code IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(zip_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE zip_code IS NOT NULL AND regexp_replace(zip_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_zip_code) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT zip_code) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'neighborhood_name' AS column_name,
           CAST(count(*) FILTER (WHERE neighborhood_name IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(neighborhood_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE neighborhood_name IS NOT NULL AND regexp_replace(neighborhood_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_neighborhood_name) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT neighborhood_name) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'property_type' AS column_name,
           CAST(count(*) FILTER (WHERE property_type IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(property_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE property_type IS NOT NULL AND regexp_replace(property_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_property_type) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT property_type) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'bedrooms' AS column_name,
           CAST(count(*) FILTER (WHERE bedrooms IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(bedrooms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE bedrooms IS NOT NULL AND regexp_replace(bedrooms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_bedrooms) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT bedrooms) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'bathrooms' AS column_name,
           CAST(count(*) FILTER (WHERE bathrooms IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(bathrooms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE bathrooms IS NOT NULL AND regexp_replace(bathrooms, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_bathrooms) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT bathrooms) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'sqft' AS column_name,
           CAST(count(*) FILTER (WHERE sqft IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(sqft, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE sqft IS NOT NULL AND regexp_replace(sqft, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_sqft) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT sqft) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'asking_price' AS column_name,
           CAST(count(*) FILTER (WHERE asking_price IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(asking_price, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE asking_price IS NOT NULL AND regexp_replace(asking_price, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_asking_price) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT asking_price) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'closed_price' AS column_name,
           CAST(count(*) FILTER (WHERE closed_price IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(closed_price, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE closed_price IS NOT NULL AND regexp_replace(closed_price, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_closed_price) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT closed_price) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'transaction_date' AS column_name,
           CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(transaction_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE transaction_date IS NOT NULL AND regexp_replace(transaction_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_transaction_date) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT transaction_date) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'status' AS column_name,
           CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE status IS NOT NULL AND regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_status) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT status) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'agent_full_name' AS column_name,
           CAST(count(*) FILTER (WHERE agent_full_name IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(agent_full_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE agent_full_name IS NOT NULL AND regexp_replace(agent_full_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_agent_full_name) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT agent_full_name) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'agent_email' AS column_name,
           CAST(count(*) FILTER (WHERE agent_email IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(agent_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE agent_email IS NOT NULL AND regexp_replace(agent_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_agent_email) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT agent_email) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'agent_phone' AS column_name,
           CAST(count(*) FILTER (WHERE agent_phone IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(agent_phone, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE agent_phone IS NOT NULL AND regexp_replace(agent_phone, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_agent_phone) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT agent_phone) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'office_name' AS column_name,
           CAST(count(*) FILTER (WHERE office_name IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(office_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE office_name IS NOT NULL AND regexp_replace(office_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_office_name) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT office_name) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'client_full_name' AS column_name,
           CAST(count(*) FILTER (WHERE client_full_name IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(client_full_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE client_full_name IS NOT NULL AND regexp_replace(client_full_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_client_full_name) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT client_full_name) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'client_email' AS column_name,
           CAST(count(*) FILTER (WHERE client_email IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(client_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE client_email IS NOT NULL AND regexp_replace(client_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_client_email) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT client_email) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'client_phone' AS column_name,
           CAST(count(*) FILTER (WHERE client_phone IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(client_phone, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE client_phone IS NOT NULL AND regexp_replace(client_phone, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_client_phone) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT client_phone) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'client_type' AS column_name,
           CAST(count(*) FILTER (WHERE client_type IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(client_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE client_type IS NOT NULL AND regexp_replace(client_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_client_type) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT client_type) AS BIGINT) AS distinct_values
    FROM lines
UNION ALL
    SELECT 'service_type' AS column_name,
           CAST(count(*) FILTER (WHERE service_type IS NULL) AS BIGINT) AS null_lines,
           CAST(count(*) FILTER (WHERE regexp_replace(service_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_lines,
           CAST(count(*) FILTER (WHERE service_type IS NOT NULL AND regexp_replace(service_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT ok_service_type) AS BIGINT) AS invalid_lines,
           CAST(count(DISTINCT service_type) AS BIGINT) AS distinct_values
    FROM lines
