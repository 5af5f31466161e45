-- Lines wide enough to hold the gender counts.
SELECT line_id, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields FROM landed_lines WHERE len(string_split(value, ',')) >= 42
