-- Residence blocks delivered more than once, with rows and distinct versions.
WITH v AS (SELECT "h_geocode", "C000", "CA01", "CA02", "CA03", "CE01", "CE02", "CE03", "CNS01", "CNS02", "CNS03", "CNS04", "CNS05", "CNS06", "CNS07", "CNS08", "CNS09", "CNS10", "CNS11", "CNS12", "CNS13", "CNS14", "CNS15", "CNS16", "CNS17", "CNS18", "CNS19", "CNS20", "CR01", "CR02", "CR03", "CR04", "CR05", "CR06", "CR07", "CT01", "CT02", "CD01", "CD02", "CD03", "male", "female", "CFA01", "CFA02", "CFA03", "CFA04", "CFA05", "CFS01", "CFS02", "CFS03", "CFS04", "CFS05", "createdate", count(*) AS copies FROM rac GROUP BY ALL)
SELECT h_geocode, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY h_geocode HAVING sum(copies) >= 2
