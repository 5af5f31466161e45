-- Per home block: its greatest complete age row and how many complete rows it has.
SELECT h_geocode, n_rac, CA01 AS t1, CA02 AS t2, CA03 AS t3 FROM (
  SELECT *, count(*) OVER (PARTITION BY h_geocode) AS n_rac,
         row_number() OVER (PARTITION BY h_geocode ORDER BY CA01 DESC, CA02 DESC, CA03 DESC) AS pick
  FROM rac WHERE CA01 IS NOT NULL AND CA02 IS NOT NULL AND CA03 IS NOT NULL) x
WHERE pick = 1
