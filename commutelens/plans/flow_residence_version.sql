WITH versions AS (
  SELECT h_geocode, createdate AS rac_createdate, max(C000) AS residents
  FROM rac GROUP BY ALL
)
SELECT f.w_geocode, f.h_geocode, f.createdate, f.S000, v.rac_createdate, v.residents
FROM od_main f ASOF LEFT JOIN versions v
  ON f.h_geocode = v.h_geocode AND f.createdate >= v.rac_createdate
