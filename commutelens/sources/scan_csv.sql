-- Flow files read as header CSV, thirteen text columns.
SELECT line_id, nullif(f[1], '') AS w_geocode, nullif(f[2], '') AS h_geocode, nullif(f[3], '') AS S000, nullif(f[4], '') AS SA01, nullif(f[5], '') AS SA02, nullif(f[6], '') AS SA03, nullif(f[7], '') AS SE01, nullif(f[8], '') AS SE02, nullif(f[9], '') AS SE03, nullif(f[10], '') AS SI01, nullif(f[11], '') AS SI02, nullif(f[12], '') AS SI03, nullif(f[13], '') AS createdate
FROM (SELECT line_id, string_split(regexp_replace(value, '\r$', ''), ',') AS f, regexp_replace(value, '\r$', '') AS v
      FROM landed_lines WHERE starts_with(file_name, 'od_')) x
WHERE v <> '' AND NOT contains(f[1], 'geocode')
