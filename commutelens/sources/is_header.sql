-- Header flag of every line.
SELECT line_id, contains(split_part(value, ',', 1), 'geocode') AS is_header FROM landed_lines
