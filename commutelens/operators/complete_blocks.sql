-- Home blocks with more than one record, with their counts per table.
SELECT h_geocode,
       count(*) FILTER (WHERE side = 'rac') AS n_rac,
       count(*) FILTER (WHERE side = 'od') AS n_od
FROM (SELECT h_geocode, 'od' AS side FROM od_main UNION ALL SELECT h_geocode, 'rac' FROM rac) u
GROUP BY h_geocode HAVING count(*) > 1
