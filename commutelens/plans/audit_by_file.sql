-- Audit statuses counted per delivered file.
WITH l AS (SELECT line_id, file_name, line_no, value, string_split(value, ',') AS f FROM landed_lines),
c AS (
  SELECT *, len(f) AS n,
         CASE WHEN len(f) = 13 THEN f[2] ELSE f[1] END AS home,
         CASE
           WHEN contains(f[1], 'geocode') THEN 'header'
           WHEN len(f) < 13 THEN 'bad_width'
           WHEN (len(f) = 13 AND (length(f[1]) < 15 OR length(f[2]) < 15)) OR (len(f) > 13 AND length(f[1]) < 15) THEN 'short_geocode'
           WHEN len(f) BETWEEN 14 AND 41 THEN 'truncated_rac'
           WHEN len(f) = 13 AND (regexp_matches(f[4], '^\s*$') OR regexp_matches(f[5], '^\s*$') OR regexp_matches(f[6], '^\s*$') OR regexp_matches(f[7], '^\s*$') OR regexp_matches(f[8], '^\s*$') OR regexp_matches(f[9], '^\s*$')) THEN 'blank_count'
           WHEN len(f) > 13 AND (regexp_matches(f[3], '^\s*$') OR regexp_matches(f[4], '^\s*$') OR regexp_matches(f[5], '^\s*$') OR regexp_matches(f[6], '^\s*$') OR regexp_matches(f[7], '^\s*$') OR regexp_matches(f[8], '^\s*$') OR regexp_matches(f[41], '^\s*$') OR regexp_matches(f[42], '^\s*$')) THEN 'blank_count'
           WHEN len(f) = 13 AND (TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[8], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[9], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL) THEN 'non_numeric_count'
           WHEN len(f) > 13 AND (TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[8], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[41], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL OR TRY_CAST(regexp_extract(f[42], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL) THEN 'non_numeric_count'
         END AS line_status
  FROM l),
b AS (
  SELECT home, count(*) FILTER (WHERE n = 13) AS n_od, count(*) FILTER (WHERE n > 13) AS n_rac
  FROM c WHERE line_status IS NULL GROUP BY home),
s AS (
  SELECT c.file_name,
         coalesce(c.line_status,
                  CASE WHEN c.n > 13 THEN (CASE WHEN b.n_rac >= 2 THEN 'duplicate_rac'
                                                WHEN b.n_od = 0 THEN 'rac_without_od' ELSE 'ok' END)
                       ELSE (CASE WHEN b.n_rac = 0 THEN 'od_without_rac' ELSE 'ok' END) END) AS status
  FROM c LEFT JOIN b ON c.line_status IS NULL AND c.home = b.home)
SELECT file_name, status, count(*) AS n_lines FROM s GROUP BY file_name, status
