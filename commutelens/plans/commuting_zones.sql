-- Each tract follows its largest outgoing flow to ever larger tracts.
WITH RECURSIVE flows AS (
  SELECT substring(h_geocode, 1, 11) AS home, substring(w_geocode, 1, 11) AS work,
         CAST(coalesce(sum(S000), 0) AS BIGINT) AS n
  FROM od_main WHERE length(h_geocode) >= 15 AND length(w_geocode) >= 15 GROUP BY 1, 2),
jobs AS (
  SELECT tract, CAST(sum(n) AS BIGINT) AS jobs
  FROM (SELECT home AS tract, 0 AS n FROM flows UNION ALL SELECT work, n FROM flows) x GROUP BY tract),
main AS (
  SELECT home, work FROM flows WHERE home <> work AND n > 0
  QUALIFY row_number() OVER (PARTITION BY home ORDER BY n DESC, work) = 1),
tracts AS (
  SELECT j.tract, m.work AS main_destination, j.jobs,
         CASE WHEN d.jobs > j.jobs OR (d.jobs = j.jobs AND d.tract < j.tract) THEN m.work END AS next
  FROM jobs j LEFT JOIN main m ON m.home = j.tract LEFT JOIN jobs d ON d.tract = m.work),
zones AS (
  SELECT tract, tract AS zone FROM tracts WHERE next IS NULL
  UNION ALL
  SELECT t.tract, z.zone FROM tracts t JOIN zones z ON t.next = z.tract)
SELECT t.tract, t.main_destination, t.jobs, z.zone FROM tracts t JOIN zones z USING (tract)
