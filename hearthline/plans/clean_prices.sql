-- Cleaned asking and closed prices of every distinct feed line (DuckDB).
SELECT DISTINCT source_file, line_no,
       CASE WHEN coalesce(regexp_full_match(regexp_replace(replace(replace(asking_price, '$', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(regexp_replace(replace(replace(asking_price, '$', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DECIMAL(38,2)) ELSE CAST(0 AS DECIMAL(38,2)) END AS asking_price,
       CASE WHEN coalesce(regexp_full_match(regexp_replace(replace(replace(closed_price, '$', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(regexp_replace(replace(replace(closed_price, '$', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DECIMAL(38,2)) ELSE CAST(0 AS DECIMAL(38,2)) END AS closed_price
FROM listing_feed
