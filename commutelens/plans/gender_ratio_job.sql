-- Male and female residents of county 42029 from raw lines.
WITH lf AS (SELECT string_split(value, ',') AS f FROM landed_lines),
g AS (SELECT f[1] AS geocode, TRY_CAST(regexp_extract(f[41], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS male, TRY_CAST(regexp_extract(f[42], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS female FROM lf WHERE len(f) >= 42)
SELECT 'Male to Female Ratio:' AS label, CAST(sum(male) AS BIGINT) AS male, CAST(sum(female) AS BIGINT) AS female
FROM g WHERE length(geocode) >= 15 AND starts_with(geocode, '42029') AND male IS NOT NULL AND female IS NOT NULL
HAVING count(*) > 0
