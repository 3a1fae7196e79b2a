-- The two-letter state code of every distinct feed line (DuckDB).
SELECT DISTINCT source_file, line_no,
       CASE WHEN upper(regexp_replace(state_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('NY', 'NEW YORK') THEN 'NY' WHEN upper(regexp_replace(state_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('NJ', 'NEW JERSEY') THEN 'NJ' WHEN upper(regexp_replace(state_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('CT', 'CONNECTICUT') THEN 'CT' ELSE 'NY' END AS state_code
FROM listing_feed
