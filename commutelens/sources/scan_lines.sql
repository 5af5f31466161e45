-- Every delivered line as landed.
SELECT line_id, file_name, line_no, value FROM landed_lines
