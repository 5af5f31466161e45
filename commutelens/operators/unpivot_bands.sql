-- Three labelled age rows per residence row.
SELECT h_geocode, 'ages_lower' AS band, CA01 AS count FROM rac
UNION ALL SELECT h_geocode, 'ages_middle', CA02 FROM rac
UNION ALL SELECT h_geocode, 'ages_upper', CA03 FROM rac
