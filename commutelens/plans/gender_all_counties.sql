-- Male and female residents and ratio per county.
SELECT substring(h_geocode, 1, 5) AS county,
       CAST(sum(male) AS BIGINT) AS male, CAST(sum(female) AS BIGINT) AS female,
       CAST(sum(male) AS DOUBLE) / nullif(CAST(sum(female) AS DOUBLE), 0) AS ratio
FROM rac
WHERE length(h_geocode) >= 15 AND male IS NOT NULL AND female IS NOT NULL
GROUP BY 1
