-- Every line split into its comma-separated fields.
SELECT line_id, string_split(value, ',') AS fields FROM landed_lines
