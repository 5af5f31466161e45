-- Per-block commuters and residents of the home-block join rolled up per age band.
WITH o AS (
  SELECT h_geocode, count(*) AS n_od,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA01 ELSE 0 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA02 ELSE 0 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA03 ELSE 0 END) AS c3
  FROM od_main WHERE length(w_geocode) >= 15 AND SA01 IS NOT NULL AND SA02 IS NOT NULL AND SA03 IS NOT NULL
  GROUP BY h_geocode),
r AS (
  SELECT h_geocode, n_rac, CA01 AS t1, CA02 AS t2, CA03 AS t3 FROM (
    SELECT *, count(*) OVER (PARTITION BY h_geocode) AS n_rac,
           row_number() OVER (PARTITION BY h_geocode ORDER BY CA01 DESC, CA02 DESC, CA03 DESC) AS pick
    FROM rac WHERE length(h_geocode) >= 15 AND CA01 IS NOT NULL AND CA02 IS NOT NULL AND CA03 IS NOT NULL) x
  WHERE pick = 1),
j AS (
  SELECT r.h_geocode, r.n_rac, coalesce(o.n_od, 0) AS n_od,
         coalesce(o.c1, 0) AS c1, coalesce(o.c2, 0) AS c2, coalesce(o.c3, 0) AS c3,
         r.t1, r.t2, r.t3
  FROM r LEFT JOIN o USING (h_geocode)),
k AS (SELECT * FROM j WHERE n_rac + n_od >= 2),
s AS (SELECT sum(c1) AS c1, sum(c2) AS c2, sum(c3) AS c3, sum(t1) AS t1, sum(t2) AS t2, sum(t3) AS t3 FROM j)
SELECT band, CAST(coalesce(c, 0) AS BIGINT) AS commuters, CAST(coalesce(t, 0) AS BIGINT) AS total
FROM (
  SELECT 'ages_lower' AS band, c1 AS c, t1 AS t FROM s UNION ALL
  SELECT 'ages_middle', c2, t2 FROM s UNION ALL
  SELECT 'ages_upper', c3, t3 FROM s
) b
