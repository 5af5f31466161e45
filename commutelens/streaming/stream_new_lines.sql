WITH timed AS (
  SELECT *, min(landed_at) OVER (PARTITION BY file_name) AS first_at FROM landed_lines
)
SELECT file_name, line_no, value, min(landed_at) AS landed_at
FROM timed WHERE landed_at <= first_at + INTERVAL 336 HOUR
GROUP BY file_name, line_no, value
