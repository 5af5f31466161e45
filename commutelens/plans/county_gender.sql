-- Male and female residents of county 42029 and their ratio.
SELECT '42029' AS county,
       CAST(sum(male) AS BIGINT) AS male, CAST(sum(female) AS BIGINT) AS female,
       CAST(sum(male) AS DOUBLE) / nullif(CAST(sum(female) AS DOUBLE), 0) AS ratio
FROM rac
WHERE length(h_geocode) >= 15 AND starts_with(h_geocode, '42029') AND male IS NOT NULL AND female IS NOT NULL
HAVING count(*) > 0
