-- Typed flow rows parsed from raw lines.
SELECT line_id, nullif(f[1], '') AS w_geocode, nullif(f[2], '') AS h_geocode, TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS S000, TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA01, TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA02, TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA03, TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE01, TRY_CAST(regexp_extract(f[8], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE02, TRY_CAST(regexp_extract(f[9], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE03, TRY_CAST(regexp_extract(f[10], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SI01, TRY_CAST(regexp_extract(f[11], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SI02, TRY_CAST(regexp_extract(f[12], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SI03, f[13] AS createdate
FROM (SELECT line_id, string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM landed_lines) x
WHERE len(f) = 13 AND NOT contains(f[1], 'geocode')
