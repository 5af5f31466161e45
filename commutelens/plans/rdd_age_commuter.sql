-- Global age-band shares from raw lines as one record.
WITH lf AS (SELECT string_split(value, ',') AS f FROM landed_lines),
od AS (SELECT nullif(f[1], '') AS w_geocode, nullif(f[2], '') AS h_geocode, TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA01, TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA02, TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA03 FROM lf WHERE len(f) = 13 AND NOT contains(f[1], 'geocode')),
rc AS (SELECT nullif(f[1], '') AS h_geocode, TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CA01, TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CA02, TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CA03 FROM lf WHERE len(f) > 13 AND NOT contains(f[1], 'geocode')),
g AS (
  SELECT * FROM
    (SELECT sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA01 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA02 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA03 END) AS c3
     FROM od) o,
    (SELECT sum(CA01) AS t1,
         sum(CA02) AS t2,
         sum(CA03) AS t3
     FROM rc) r),
r AS (
SELECT band,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT 'ages_lower' AS band, c1 AS c, t1 AS t FROM g UNION ALL
  SELECT 'ages_middle' AS band, c2 AS c, t2 AS t FROM g UNION ALL
  SELECT 'ages_upper' AS band, c3 AS c, t3 AS t FROM g
) b)
SELECT max(CASE WHEN band = 'ages_lower' THEN share END) AS share_1, max(CASE WHEN band = 'ages_middle' THEN share END) AS share_2, max(CASE WHEN band = 'ages_upper' THEN share END) AS share_3 FROM r
