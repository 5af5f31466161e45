-- Blocks and age counts of every flow under plain names.
SELECT h_geocode, w_geocode, SA01 AS young, SA02 AS middle, SA03 AS old FROM od_main
