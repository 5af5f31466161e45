-- Global age-band commuter shares: cross-tract flows over all residents, tables summed separately.
WITH g AS (
  SELECT * FROM
    (SELECT sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA01 END) AS c1,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA02 END) AS c2,
         sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA03 END) AS c3
     FROM od_main) o,
    (SELECT sum(CA01) AS t1,
         sum(CA02) AS t2,
         sum(CA03) AS t3
     FROM rac) r)
SELECT band,
       CAST(coalesce(c, 0) AS BIGINT) AS commuters,
       CAST(coalesce(t, 0) AS BIGINT) AS total,
       CAST(coalesce(c, 0) AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share
FROM (
  SELECT 'ages_lower' AS band, c1 AS c, t1 AS t FROM g UNION ALL
  SELECT 'ages_middle' AS band, c2 AS c, t2 AS t FROM g UNION ALL
  SELECT 'ages_upper' AS band, c3 AS c, t3 AS t FROM g
) b
