-- Flows whose work block has the full block length.
SELECT w_geocode, h_geocode, SA01, SA02, SA03, SE01, SE02, SE03 FROM od_main WHERE length(w_geocode) >= 15
