-- Workers who live and work in a tract, leave it for work, and come into it.
WITH flows AS (
  SELECT substring(h_geocode, 1, 11) AS home, substring(w_geocode, 1, 11) AS work, coalesce(S000, 0) AS n
  FROM od_main WHERE length(h_geocode) >= 15 AND length(w_geocode) >= 15)
SELECT tract, CAST(sum(stay) AS BIGINT) AS stay, CAST(sum(outflow) AS BIGINT) AS outflow,
       CAST(sum(inflow) AS BIGINT) AS inflow, CAST(sum(inflow) - sum(outflow) AS BIGINT) AS net
FROM (
  SELECT home AS tract, CASE WHEN home = work THEN n ELSE 0 END AS stay,
         CASE WHEN home <> work THEN n ELSE 0 END AS outflow, 0 AS inflow FROM flows
  UNION ALL
  SELECT work, 0, 0, CASE WHEN home <> work THEN n ELSE 0 END FROM flows) x
GROUP BY tract
