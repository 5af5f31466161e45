-- Male-to-female ratio of every residence row.
SELECT h_geocode, male, female, CAST(male AS DOUBLE) / nullif(CAST(female AS DOUBLE), 0) AS ratio
FROM rac WHERE male IS NOT NULL AND female IS NOT NULL
