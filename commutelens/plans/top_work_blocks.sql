-- The twenty work blocks employing the most workers, ties broken by block code.
SELECT w_geocode, CAST(coalesce(sum(S000), 0) AS BIGINT) AS workers, count(*) AS n_flows
FROM od_main GROUP BY w_geocode
ORDER BY workers DESC, w_geocode
LIMIT 20
