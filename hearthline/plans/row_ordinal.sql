-- Dense delivery-order numbering of distinct feed lines (DuckDB).
SELECT source_file, line_no,
       CAST(row_number() OVER (ORDER BY source_file, line_no) AS BIGINT) AS ordinal
FROM (SELECT DISTINCT source_file, line_no FROM listing_feed)
