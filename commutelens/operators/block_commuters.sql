-- Per home block: flow rows and age counts of flows leaving the tract.
SELECT h_geocode, count(*) AS n_od,
       CAST(coalesce(sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA01 END), 0) AS BIGINT) AS c1,
       CAST(coalesce(sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA02 END), 0) AS BIGINT) AS c2,
       CAST(coalesce(sum(CASE WHEN substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11) THEN SA03 END), 0) AS BIGINT) AS c3
FROM od_main GROUP BY h_geocode
