-- County of every home block of the residence table.
SELECT DISTINCT h_geocode, substring(h_geocode, 1, 5) AS county FROM rac
