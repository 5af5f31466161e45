-- Workers per band by how far they commute: same tract, county, state, or another state.
SELECT reach,
       CAST(coalesce(sum(S000), 0) AS BIGINT) AS S000,
       CAST(coalesce(sum(SA01), 0) AS BIGINT) AS SA01,
       CAST(coalesce(sum(SA02), 0) AS BIGINT) AS SA02,
       CAST(coalesce(sum(SA03), 0) AS BIGINT) AS SA03,
       CAST(coalesce(sum(SE01), 0) AS BIGINT) AS SE01,
       CAST(coalesce(sum(SE02), 0) AS BIGINT) AS SE02,
       CAST(coalesce(sum(SE03), 0) AS BIGINT) AS SE03
FROM (
  SELECT *,
         CASE WHEN length(h_geocode) < 15 OR length(w_geocode) < 15 THEN 'unknown'
              WHEN substring(h_geocode, 1, 11) = substring(w_geocode, 1, 11) THEN 'same_tract'
              WHEN substring(h_geocode, 1, 5) = substring(w_geocode, 1, 5) THEN 'same_county'
              WHEN substring(h_geocode, 1, 2) = substring(w_geocode, 1, 2) THEN 'same_state'
              ELSE 'other_state' END AS reach
  FROM od_main) x
GROUP BY reach
