-- Residence records of the tagged relation.
SELECT h_geocode, '' AS w_geocode, CA01 AS b1, CA02 AS b2, CA03 AS b3 FROM rac
