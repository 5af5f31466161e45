-- Table-wide residence age sums.
SELECT CAST(coalesce(sum(CA01), 0) AS BIGINT) AS b1, CAST(coalesce(sum(CA02), 0) AS BIGINT) AS b2,
       CAST(coalesce(sum(CA03), 0) AS BIGINT) AS b3
FROM rac
