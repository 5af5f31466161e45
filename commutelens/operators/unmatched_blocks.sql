-- Home blocks present in only one table.
WITH c AS (
  SELECT h_geocode,
         count(*) FILTER (WHERE side = 'rac') AS n_rac,
         count(*) FILTER (WHERE side = 'od') AS n_od
  FROM (SELECT h_geocode, 'od' AS side FROM od_main UNION ALL SELECT h_geocode, 'rac' FROM rac) u
  GROUP BY h_geocode)
SELECT h_geocode, 'od_only' AS side, n_od AS n_rows FROM c WHERE n_rac = 0
UNION ALL
SELECT h_geocode, 'rac_only', n_rac FROM c WHERE n_od = 0
