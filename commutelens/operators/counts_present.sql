-- Residence rows with both gender counts present.
SELECT h_geocode, male, female FROM rac WHERE male IS NOT NULL AND female IS NOT NULL
