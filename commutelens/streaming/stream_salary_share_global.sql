-- Final state of the streaming global earnings shares over every landed line.
WITH lf AS (SELECT string_split(value, ',') AS f FROM landed_lines),
od AS (SELECT nullif(f[1], '') AS w_geocode, nullif(f[2], '') AS h_geocode, TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE01, TRY_CAST(regexp_extract(f[8], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE02, TRY_CAST(regexp_extract(f[9], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE03 FROM lf WHERE len(f) = 13 AND NOT contains(f[1], 'geocode')),
rc AS (SELECT nullif(f[1], '') AS h_geocode, TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CE01, TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CE02, TRY_CAST(regexp_extract(f[8], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CE03 FROM lf WHERE len(f) > 13 AND NOT contains(f[1], 'geocode')),
g AS (
  SELECT * FROM
    (SELECT sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE01 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE02 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE03 END) AS c3
     FROM od) o,
    (SELECT sum(CE01) AS t1,
         sum(CE02) AS t2,
         sum(CE03) AS t3
     FROM rc) r)
SELECT band,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT 'Salary Range 1' AS band, c1 AS c, t1 AS t FROM g UNION ALL
  SELECT 'Salary Range 2' AS band, c2 AS c, t2 AS t FROM g UNION ALL
  SELECT 'Salary Range 3' AS band, c3 AS c, t3 AS t FROM g
) b
