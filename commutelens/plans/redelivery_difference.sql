WITH sent AS (
  SELECT file_name, sent_at, max(delivery_id) AS delivery_id FROM deliveries GROUP BY ALL
), arrived AS (
  SELECT s.delivery_id, l.value, count(*) AS n
  FROM landed_lines l ASOF JOIN sent s ON l.file_name = s.file_name AND l.landed_at >= s.sent_at
  GROUP BY ALL
), pairs AS (
  SELECT file_name, delivery_id, lag(delivery_id) OVER (PARTITION BY file_name ORDER BY sent_at, delivery_id) AS replaced_id
  FROM deliveries WHERE delivery_id IN (SELECT delivery_id FROM arrived)
), sides AS (
  SELECT p.delivery_id, a.value, a.n AS now, 0 AS earlier FROM pairs p JOIN arrived a ON a.delivery_id = p.delivery_id
  UNION ALL
  SELECT p.delivery_id, a.value, 0, a.n FROM pairs p JOIN arrived a ON a.delivery_id = p.replaced_id
), counted AS (
  SELECT delivery_id, value, sum(now) AS now, sum(earlier) AS earlier FROM sides GROUP BY ALL
)
SELECT p.file_name, p.delivery_id, p.replaced_id, sum(least(now, earlier))::BIGINT AS kept,
       sum(greatest(now - earlier, 0))::BIGINT AS added, sum(greatest(earlier - now, 0))::BIGINT AS removed
FROM pairs p JOIN counted c ON c.delivery_id = p.delivery_id
WHERE p.replaced_id IS NOT NULL GROUP BY ALL
