-- Global earnings-band shares as one record in band order.
WITH g AS (
  SELECT * FROM
    (SELECT sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE01 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE02 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SE03 END) AS c3
     FROM od_main) o,
    (SELECT sum(CE01) AS t1,
         sum(CE02) AS t2,
         sum(CE03) AS t3
     FROM rac) r),
r AS (
SELECT band,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT 'Salary Range 1' AS band, c1 AS c, t1 AS t FROM g UNION ALL
  SELECT 'Salary Range 2' AS band, c2 AS c, t2 AS t FROM g UNION ALL
  SELECT 'Salary Range 3' AS band, c3 AS c, t3 AS t FROM g
) b)
SELECT max(CASE WHEN band = 'Salary Range 1' THEN share END) AS share_1, max(CASE WHEN band = 'Salary Range 2' THEN share END) AS share_2, max(CASE WHEN band = 'Salary Range 3' THEN share END) AS share_3 FROM r
