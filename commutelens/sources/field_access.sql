-- Field count, home block and age counts of every line.
SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN len(f) = 13 THEN f[2] WHEN len(f) > 13 THEN f[1] END AS home,
       CASE WHEN len(f) = 13 THEN [TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT), TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT), TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)]
            WHEN len(f) > 13 THEN [TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT), TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT), TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)] END AS ages
FROM (SELECT line_id, string_split(value, ',') AS f FROM landed_lines) x
