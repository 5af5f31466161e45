-- Census tract of every home block of the flow table.
SELECT DISTINCT h_geocode, substring(h_geocode, 1, 11) AS tract FROM od_main
