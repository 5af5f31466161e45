-- Flow or residence side of every line wide enough for either.
SELECT line_id, CASE WHEN n = 13 THEN 'od' ELSE 'rac' END AS side
FROM (SELECT line_id, len(string_split(value, ',')) AS n FROM landed_lines) x WHERE n >= 13
