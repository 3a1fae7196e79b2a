-- What deleting each single row of the report tables would do.
WITH links(table_name, row_id, parent_table, parent_id, rule) AS (
    SELECT 'offices', office_id, 'cities', city_id, 'restrict' FROM offices
    UNION ALL SELECT 'homes', property_id, 'cities', city_id, 'restrict' FROM homes
    UNION ALL SELECT 'agents', agent_id, 'offices', office_id, 'restrict' FROM agents
    UNION ALL SELECT 'client_accounts', client_id, 'agents', assigned_agent_id, 'set_null' FROM client_accounts
    UNION ALL SELECT 'listings', listing_id, 'agents', agent_id, 'restrict' FROM listings
    UNION ALL SELECT 'deals', transaction_id, 'agents', closing_agent_id, 'restrict' FROM deals
    UNION ALL SELECT 'open_houses', open_house_id, 'agents', agent_id, 'cascade' FROM open_houses
    UNION ALL SELECT 'listings', listing_id, 'client_accounts', seller_client_id, 'restrict' FROM listings
    UNION ALL SELECT 'deals', transaction_id, 'client_accounts', buyer_client_id, 'restrict' FROM deals
    UNION ALL SELECT 'listings', listing_id, 'homes', property_id, 'restrict' FROM listings
    UNION ALL SELECT 'school_links', proximity_id, 'homes', property_id, 'cascade' FROM school_links
    UNION ALL SELECT 'deals', transaction_id, 'listings', listing_id, 'restrict' FROM deals
    UNION ALL SELECT 'open_houses', open_house_id, 'listings', listing_id, 'cascade' FROM open_houses
    UNION ALL SELECT 'revenues', revenue_id, 'deals', transaction_id, 'cascade' FROM revenues
    UNION ALL SELECT 'expenses', expense_id, 'deals', transaction_id, 'cascade' FROM expenses
),
-- Nothing refers to the rows that cascades take along, so one step reaches all of them.
effects AS (
    SELECT parent_table AS table_name, parent_id AS row_id,
           list_sort(list(DISTINCT l.table_name) FILTER (rule = 'restrict')) AS blocked_by,
           count(DISTINCT (l.table_name, l.row_id)) FILTER (rule = 'cascade') AS cascaded,
           count(DISTINCT (l.table_name, l.row_id)) FILTER (rule = 'set_null') AS cleared
    FROM links l WHERE parent_id IS NOT NULL GROUP BY ALL
),
requests(table_name, row_id) AS (
    SELECT 'cities', city_id FROM cities
    UNION ALL SELECT 'offices', office_id FROM offices
    UNION ALL SELECT 'agents', agent_id FROM agents
    UNION ALL SELECT 'client_accounts', client_id FROM client_accounts
    UNION ALL SELECT 'homes', property_id FROM homes
    UNION ALL SELECT 'listings', listing_id FROM listings
    UNION ALL SELECT 'deals', transaction_id FROM deals
    UNION ALL SELECT 'revenues', revenue_id FROM revenues
    UNION ALL SELECT 'expenses', expense_id FROM expenses
    UNION ALL SELECT 'open_houses', open_house_id FROM open_houses
    UNION ALL SELECT 'school_links', proximity_id FROM school_links
)
SELECT r.table_name, r.row_id, coalesce(e.blocked_by, []::VARCHAR[]) AS blocked_by,
       CASE WHEN coalesce(len(e.blocked_by), 0) > 0 THEN 0 ELSE 1 + coalesce(e.cascaded, 0) END AS deleted_rows,
       CASE WHEN coalesce(len(e.blocked_by), 0) > 0 THEN 0 ELSE coalesce(e.cleared, 0) END AS cleared_rows
FROM requests r LEFT JOIN effects e USING (table_name, row_id)
