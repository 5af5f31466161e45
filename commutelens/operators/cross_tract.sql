-- Flows leaving their home tract.
SELECT w_geocode, h_geocode, SA01, SA02, SA03, SE01, SE02, SE03 FROM od_main WHERE substring(h_geocode, 1, 11) <> substring(w_geocode, 1, 11)
