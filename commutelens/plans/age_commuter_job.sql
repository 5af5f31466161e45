-- Matched age-band shares from raw lines.
WITH lf AS (SELECT string_split(value, ',') AS f FROM landed_lines),
od AS (SELECT nullif(f[1], '') AS w_geocode, nullif(f[2], '') AS h_geocode, TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA01, TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA02, TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SA03 FROM lf WHERE len(f) = 13),
rc AS (SELECT nullif(f[1], '') AS h_geocode, TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CA01, TRY_CAST(regexp_extract(f[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CA02, TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CA03 FROM lf WHERE len(f) > 13),
o AS (
  SELECT h_geocode, count(*) AS n_od,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA01 ELSE 0 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA02 ELSE 0 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA03 ELSE 0 END) AS c3
  FROM od WHERE length(w_geocode) >= 15 AND SA01 IS NOT NULL AND SA02 IS NOT NULL AND SA03 IS NOT NULL
  GROUP BY h_geocode),
r AS (
  SELECT h_geocode, n_rac, CA01 AS t1, CA02 AS t2, CA03 AS t3 FROM (
    SELECT *, count(*) OVER (PARTITION BY h_geocode) AS n_rac,
           row_number() OVER (PARTITION BY h_geocode ORDER BY CA01 DESC, CA02 DESC, CA03 DESC) AS pick
    FROM rc WHERE length(h_geocode) >= 15 AND CA01 IS NOT NULL AND CA02 IS NOT NULL AND CA03 IS NOT NULL) x
  WHERE pick = 1),
j AS (
  SELECT r.h_geocode, r.n_rac, coalesce(o.n_od, 0) AS n_od,
         coalesce(o.c1, 0) AS c1, coalesce(o.c2, 0) AS c2, coalesce(o.c3, 0) AS c3,
         r.t1, r.t2, r.t3
  FROM r LEFT JOIN o USING (h_geocode)),
k AS (SELECT * FROM j WHERE n_rac + n_od >= 2),
s AS (SELECT count(*) AS n, sum(c1) AS c1, sum(c2) AS c2, sum(c3) AS c3, sum(t1) AS t1, sum(t2) AS t2, sum(t3) AS t3 FROM k)
SELECT label,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT 'ages_lower' AS label, c1 AS c, t1 AS t FROM s WHERE n > 0 UNION ALL
  SELECT 'ages_middle' AS label, c2 AS c, t2 AS t FROM s WHERE n > 0 UNION ALL
  SELECT 'ages_upper' AS label, c3 AS c, t3 AS t FROM s WHERE n > 0
) b
