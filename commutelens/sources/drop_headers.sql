-- Lines that are not headers.
SELECT line_id, value FROM landed_lines WHERE NOT contains(split_part(value, ',', 1), 'geocode')
