-- Flow and residence rows stacked with a source tag (age bands).
SELECT h_geocode, w_geocode, SA01 AS b1, SA02 AS b2, SA03 AS b3, 'od' AS side FROM od_main
UNION ALL
SELECT h_geocode, '' AS w_geocode, CA01, CA02, CA03, 'rac' FROM rac
