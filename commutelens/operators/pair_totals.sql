-- Table-wide commuter and resident age sums in one record.
SELECT * FROM
  (SELECT CAST(coalesce(sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA01 END), 0) AS BIGINT) AS c1,
          CAST(coalesce(sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA02 END), 0) AS BIGINT) AS c2,
          CAST(coalesce(sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA03 END), 0) AS BIGINT) AS c3
   FROM od_main) o,
  (SELECT CAST(coalesce(sum(CA01), 0) AS BIGINT) AS t1, CAST(coalesce(sum(CA02), 0) AS BIGINT) AS t2,
          CAST(coalesce(sum(CA03), 0) AS BIGINT) AS t3
   FROM rac) r
