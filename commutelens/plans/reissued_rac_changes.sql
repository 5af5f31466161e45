-- Residence blocks delivered under several createdates: counts of the first and last version.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY h_geocode, createdate ORDER BY C000 DESC NULLS LAST, CA01 DESC NULLS LAST, CA02 DESC NULLS LAST, CA03 DESC NULLS LAST, CE01 DESC NULLS LAST, CE02 DESC NULLS LAST, CE03 DESC NULLS LAST, male DESC NULLS LAST, female DESC NULLS LAST) AS pick
    FROM rac) x
  WHERE pick = 1),
d AS (
  SELECT h_geocode, count(*) AS n_dates, min(createdate) AS first_date, max(createdate) AS last_date
  FROM v GROUP BY h_geocode HAVING count(*) >= 2)
SELECT d.h_geocode, d.first_date, d.last_date, d.n_dates,
       f.C000 AS C000_first, l.C000 AS C000_last,
       f.CA01 AS CA01_first, l.CA01 AS CA01_last,
       f.CA02 AS CA02_first, l.CA02 AS CA02_last,
       f.CA03 AS CA03_first, l.CA03 AS CA03_last,
       f.CE01 AS CE01_first, l.CE01 AS CE01_last,
       f.CE02 AS CE02_first, l.CE02 AS CE02_last,
       f.CE03 AS CE03_first, l.CE03 AS CE03_last,
       f.male AS male_first, l.male AS male_last,
       f.female AS female_first, l.female AS female_last
FROM d
JOIN v f ON f.h_geocode = d.h_geocode AND f.createdate = d.first_date
JOIN v l ON l.h_geocode = d.h_geocode AND l.createdate = d.last_date
