-- Blocks and age counts picked by position from raw lines.
SELECT line_id, CASE WHEN len(f) = 13 THEN 'od' ELSE 'rac' END AS side,
       nullif(CASE WHEN len(f) = 13 THEN f[2] ELSE f[1] END, '') AS home,
       CASE WHEN len(f) = 13 THEN nullif(f[1], '') END AS work,
       CASE WHEN len(f) = 13 THEN TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS b1,
       CASE WHEN len(f) = 13 THEN TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS b2,
       CASE WHEN len(f) = 13 THEN TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS b3
FROM (SELECT line_id, value, string_split(value, ',') AS f FROM landed_lines) x
WHERE len(f) >= 13 AND NOT contains(f[1], 'geocode')
