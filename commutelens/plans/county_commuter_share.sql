-- Global commuter shares of all six bands per home county.
WITH u AS (
  SELECT substring(h_geocode, 1, 5) AS county,
         CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA01 END AS age_c1, NULL AS age_t1,
         CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA02 END AS age_c2, NULL AS age_t2,
         CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA03 END AS age_c3, NULL AS age_t3,
         CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE01 END AS salary_c1, NULL AS salary_t1,
         CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE02 END AS salary_c2, NULL AS salary_t2,
         CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE03 END AS salary_c3, NULL AS salary_t3
  FROM od_main
  UNION ALL
  SELECT substring(h_geocode, 1, 5) AS county,
         NULL AS age_c1, CA01 AS age_t1,
         NULL AS age_c2, CA02 AS age_t2,
         NULL AS age_c3, CA03 AS age_t3,
         NULL AS salary_c1, CE01 AS salary_t1,
         NULL AS salary_c2, CE02 AS salary_t2,
         NULL AS salary_c3, CE03 AS salary_t3
  FROM rac),
s AS (
  SELECT county,
         sum(age_c1) AS age_c1, sum(age_t1) AS age_t1,
         sum(age_c2) AS age_c2, sum(age_t2) AS age_t2,
         sum(age_c3) AS age_c3, sum(age_t3) AS age_t3,
         sum(salary_c1) AS salary_c1, sum(salary_t1) AS salary_t1,
         sum(salary_c2) AS salary_c2, sum(salary_t2) AS salary_t2,
         sum(salary_c3) AS salary_c3, sum(salary_t3) AS salary_t3
  FROM u GROUP BY county)
SELECT county, band,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT county, 'ages_lower' AS band, age_c1 AS c, age_t1 AS t FROM s UNION ALL
  SELECT county, 'ages_middle' AS band, age_c2 AS c, age_t2 AS t FROM s UNION ALL
  SELECT county, 'ages_upper' AS band, age_c3 AS c, age_t3 AS t FROM s UNION ALL
  SELECT county, 'Salary Range 1' AS band, salary_c1 AS c, salary_t1 AS t FROM s UNION ALL
  SELECT county, 'Salary Range 2' AS band, salary_c2 AS c, salary_t2 AS t FROM s UNION ALL
  SELECT county, 'Salary Range 3' AS band, salary_c3 AS c, salary_t3 AS t FROM s
) b
