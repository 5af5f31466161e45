-- Home and work tracts of every flow with its age counts.
SELECT substring(h_geocode, 1, 11) AS home, substring(w_geocode, 1, 11) AS work, SA01 AS young, SA02 AS middle, SA03 AS old FROM od_main
