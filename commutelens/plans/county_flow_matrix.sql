-- Workers from each home county to each work county.
SELECT substring(h_geocode, 1, 5) AS home_county, substring(w_geocode, 1, 5) AS work_county,
       CAST(coalesce(sum(S000), 0) AS BIGINT) AS workers, CAST(coalesce(sum(SA01), 0) AS BIGINT) AS young,
       CAST(coalesce(sum(SA02), 0) AS BIGINT) AS middle, CAST(coalesce(sum(SA03), 0) AS BIGINT) AS old
FROM od_main WHERE length(h_geocode) >= 15 AND length(w_geocode) >= 15
GROUP BY 1, 2
