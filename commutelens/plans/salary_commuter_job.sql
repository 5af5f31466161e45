-- Matched earnings-band shares from raw lines.
WITH lf AS (SELECT string_split(value, ',') AS f FROM landed_lines),
od AS (SELECT nullif(f[1], '') AS w_geocode, nullif(f[2], '') AS h_geocode, TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE01, TRY_CAST(regexp_extract(f[8], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE02, TRY_CAST(regexp_extract(f[9], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS SE03 FROM lf WHERE len(f) = 13),
rc AS (SELECT nullif(f[1], '') AS h_geocode, TRY_CAST(regexp_extract(f[6], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CE01, TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CE02, TRY_CAST(regexp_extract(f[8], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS CE03 FROM lf WHERE len(f) > 13),
o AS (
  SELECT h_geocode, count(*) AS n_od,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE01 ELSE 0 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE02 ELSE 0 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE03 ELSE 0 END) AS c3
  FROM od WHERE length(w_geocode) >= 15 AND SE01 IS NOT NULL AND SE02 IS NOT NULL AND SE03 IS NOT NULL
  GROUP BY h_geocode),
r AS (
  SELECT h_geocode, n_rac, CE01 AS t1, CE02 AS t2, CE03 AS t3 FROM (
    SELECT *, count(*) OVER (PARTITION BY h_geocode) AS n_rac,
           row_number() OVER (PARTITION BY h_geocode ORDER BY CE01 DESC, CE02 DESC, CE03 DESC) AS pick
    FROM rc WHERE length(h_geocode) >= 15 AND CE01 IS NOT NULL AND CE02 IS NOT NULL AND CE03 IS NOT NULL) x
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
  SELECT 'Salary Range 1' AS label, c1 AS c, t1 AS t FROM s WHERE n > 0 UNION ALL
  SELECT 'Salary Range 2' AS label, c2 AS c, t2 AS t FROM s WHERE n > 0 UNION ALL
  SELECT 'Salary Range 3' AS label, c3 AS c, t3 AS t FROM s WHERE n > 0
) b
