-- Outbox counts per type and delivery status.
SELECT type, status, count(*) AS count, count(sent_at) AS sent_count,
       sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS failed_count
FROM notifications GROUP BY type, status ORDER BY type, status
