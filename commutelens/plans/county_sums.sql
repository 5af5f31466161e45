-- Male and female sums per county prefix over every row.
SELECT substring(h_geocode, 1, 5) AS county, CAST(sum(male) AS BIGINT) AS male, CAST(sum(female) AS BIGINT) AS female
FROM rac GROUP BY 1
