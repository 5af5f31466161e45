-- Final state of the streaming county gender totals over every landed line.
WITH lf AS (SELECT string_split(value, ',') AS f FROM landed_lines),
g AS (SELECT f[1] AS geocode, TRY_CAST(regexp_extract(f[41], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS male, TRY_CAST(regexp_extract(f[42], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS female FROM lf WHERE len(f) >= 42)
SELECT substring(geocode, 1, 5) AS county, CAST(sum(male) AS BIGINT) AS male, CAST(sum(female) AS BIGINT) AS female,
       CAST(sum(male) AS DOUBLE) / nullif(CAST(sum(female) AS DOUBLE), 0) AS ratio
FROM g WHERE length(geocode) >= 15 AND male IS NOT NULL AND female IS NOT NULL
GROUP BY 1
