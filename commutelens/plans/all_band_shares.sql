-- Global and matched shares of both band dimensions side by side.
WITH age_g AS (
  SELECT * FROM
    (SELECT sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA01 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA02 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA03 END) AS c3
     FROM od_main) o,
    (SELECT sum(CA01) AS t1,
         sum(CA02) AS t2,
         sum(CA03) AS t3
     FROM rac) r),
age_o AS (
  SELECT h_geocode, count(*) AS n_od,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA01 ELSE 0 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA02 ELSE 0 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA03 ELSE 0 END) AS c3
  FROM od_main WHERE length(w_geocode) >= 15 AND SA01 IS NOT NULL AND SA02 IS NOT NULL AND SA03 IS NOT NULL
  GROUP BY h_geocode),
age_r AS (
  SELECT h_geocode, n_rac, CA01 AS t1, CA02 AS t2, CA03 AS t3 FROM (
    SELECT *, count(*) OVER (PARTITION BY h_geocode) AS n_rac,
           row_number() OVER (PARTITION BY h_geocode ORDER BY CA01 DESC, CA02 DESC, CA03 DESC) AS pick
    FROM rac WHERE length(h_geocode) >= 15 AND CA01 IS NOT NULL AND CA02 IS NOT NULL AND CA03 IS NOT NULL) x
  WHERE pick = 1),
age_j AS (
  SELECT r.h_geocode, r.n_rac, coalesce(o.n_od, 0) AS n_od,
         coalesce(o.c1, 0) AS c1, coalesce(o.c2, 0) AS c2, coalesce(o.c3, 0) AS c3,
         r.t1, r.t2, r.t3
  FROM age_r r LEFT JOIN age_o o USING (h_geocode)),
age_k AS (SELECT * FROM age_j WHERE n_rac + n_od >= 2),
age_s AS (SELECT count(*) AS n, sum(c1) AS c1, sum(c2) AS c2, sum(c3) AS c3, sum(t1) AS t1, sum(t2) AS t2, sum(t3) AS t3 FROM age_k),
salary_g AS (
  SELECT * FROM
    (SELECT sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE01 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE02 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE03 END) AS c3
     FROM od_main) o,
    (SELECT sum(CE01) AS t1,
         sum(CE02) AS t2,
         sum(CE03) AS t3
     FROM rac) r),
salary_o AS (
  SELECT h_geocode, count(*) AS n_od,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE01 ELSE 0 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE02 ELSE 0 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE03 ELSE 0 END) AS c3
  FROM od_main WHERE length(w_geocode) >= 15 AND SE01 IS NOT NULL AND SE02 IS NOT NULL AND SE03 IS NOT NULL
  GROUP BY h_geocode),
salary_r AS (
  SELECT h_geocode, n_rac, CE01 AS t1, CE02 AS t2, CE03 AS t3 FROM (
    SELECT *, count(*) OVER (PARTITION BY h_geocode) AS n_rac,
           row_number() OVER (PARTITION BY h_geocode ORDER BY CE01 DESC, CE02 DESC, CE03 DESC) AS pick
    FROM rac WHERE length(h_geocode) >= 15 AND CE01 IS NOT NULL AND CE02 IS NOT NULL AND CE03 IS NOT NULL) x
  WHERE pick = 1),
salary_j AS (
  SELECT r.h_geocode, r.n_rac, coalesce(o.n_od, 0) AS n_od,
         coalesce(o.c1, 0) AS c1, coalesce(o.c2, 0) AS c2, coalesce(o.c3, 0) AS c3,
         r.t1, r.t2, r.t3
  FROM salary_r r LEFT JOIN salary_o o USING (h_geocode)),
salary_k AS (SELECT * FROM salary_j WHERE n_rac + n_od >= 2),
salary_s AS (SELECT count(*) AS n, sum(c1) AS c1, sum(c2) AS c2, sum(c3) AS c3, sum(t1) AS t1, sum(t2) AS t2, sum(t3) AS t3 FROM salary_k)
SELECT 'global' AS population, * FROM (
SELECT band,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT 'ages_lower' AS band, c1 AS c, t1 AS t FROM age_g UNION ALL
  SELECT 'ages_middle' AS band, c2 AS c, t2 AS t FROM age_g UNION ALL
  SELECT 'ages_upper' AS band, c3 AS c, t3 AS t FROM age_g
) b) gg
UNION ALL
SELECT 'matched' AS population, * FROM (
SELECT band,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT 'ages_lower' AS band, c1 AS c, t1 AS t FROM age_s WHERE n > 0 UNION ALL
  SELECT 'ages_middle' AS band, c2 AS c, t2 AS t FROM age_s WHERE n > 0 UNION ALL
  SELECT 'ages_upper' AS band, c3 AS c, t3 AS t FROM age_s WHERE n > 0
) b) mm
UNION ALL
SELECT 'global' AS population, * FROM (
SELECT band,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT 'Salary Range 1' AS band, c1 AS c, t1 AS t FROM salary_g UNION ALL
  SELECT 'Salary Range 2' AS band, c2 AS c, t2 AS t FROM salary_g UNION ALL
  SELECT 'Salary Range 3' AS band, c3 AS c, t3 AS t FROM salary_g
) b) gg
UNION ALL
SELECT 'matched' AS population, * FROM (
SELECT band,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT 'Salary Range 1' AS band, c1 AS c, t1 AS t FROM salary_s WHERE n > 0 UNION ALL
  SELECT 'Salary Range 2' AS band, c2 AS c, t2 AS t FROM salary_s WHERE n > 0 UNION ALL
  SELECT 'Salary Range 3' AS band, c3 AS c, t3 AS t FROM salary_s WHERE n > 0
) b) mm
