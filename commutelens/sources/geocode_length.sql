-- Characters of the leading geocode field of every line.
SELECT line_id, CAST(length(split_part(value, ',', 1)) AS INTEGER) AS n_chars FROM landed_lines
