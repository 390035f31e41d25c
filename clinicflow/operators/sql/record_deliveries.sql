-- Delivery outcomes for due rows: even ids sent (stamped now), odd ids failed.
SELECT id, CASE WHEN id % 2 = 0 THEN 'sent' ELSE 'failed' END AS status,
       CASE WHEN id % 2 = 0 THEN TIMESTAMP '2026-07-01 09:00:00' ELSE sent_at END AS sent_at
FROM notifications
WHERE status = 'pending' AND (scheduled_for IS NULL OR scheduled_for <= TIMESTAMP '2026-07-01 09:00:00')
