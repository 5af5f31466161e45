-- Age and earnings counts of every 13-field line as integers.
SELECT line_id, TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA01, TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA02, TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA03,
       TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE01, TRY_CAST(regexp_extract(f[8], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE02, TRY_CAST(regexp_extract(f[9], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE03
FROM (SELECT line_id, string_split(value, ',') AS f FROM landed_lines) x WHERE len(f) = 13
