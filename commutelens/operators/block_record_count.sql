-- Records per home block across both tables.
SELECT h_geocode, count(*) AS n FROM (
  SELECT h_geocode FROM od_main UNION ALL SELECT h_geocode FROM rac) u
GROUP BY h_geocode
