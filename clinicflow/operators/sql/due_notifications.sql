-- Pending outbox rows due at 2026-07-01 09:00, oldest first.
SELECT n.id, n.type, n.recipient_id, n.recipient_type, n.title, n.message, n.related_table, n.related_id,
       n.scheduled_for, n.created_at,
       CASE WHEN n.recipient_type = 'patient' THEN p.first_name || ' ' || p.last_name
            WHEN n.recipient_type = 'staff' THEN s.username ELSE 'Unknown' END AS recipient_name
FROM notifications n
LEFT JOIN patients p ON n.recipient_type = 'patient' AND p.id = n.recipient_id
LEFT JOIN medical_staff s ON n.recipient_type = 'staff' AND s.id = n.recipient_id
WHERE n.status = 'pending' AND (n.scheduled_for IS NULL OR n.scheduled_for <= TIMESTAMP '2026-07-01 09:00:00')
ORDER BY n.created_at, n.id
