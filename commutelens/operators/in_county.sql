-- Residence rows of county 42029.
SELECT h_geocode, C000, male, female FROM rac WHERE starts_with(h_geocode, '42029')
