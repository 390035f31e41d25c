-- Actions of the nightly run: new invoices, overdue notices, overdue marks and reminders.
WITH paid AS (SELECT invoice_id, sum(amount) AS paid FROM payments GROUP BY invoice_id)
SELECT 'invoice_created' AS kind, a.id AS row_id
FROM appointments a JOIN treatment_records r ON r.appointment_id = a.id
WHERE a.status = 'Completed' AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.appointment_id = a.id)
GROUP BY a.id HAVING sum(r.total_price) > 0
UNION ALL
SELECT 'overdue_notice', i.id FROM invoices i
WHERE i.status = 'Sent' AND i.created_at < TIMESTAMP '2026-06-01 09:00:00'
  AND NOT EXISTS (SELECT 1 FROM notifications n WHERE n.type = 'invoice_overdue' AND n.related_table = 'invoices'
                  AND n.related_id = i.id)
UNION ALL
SELECT 'marked_overdue', i.id FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
WHERE i.status = 'Sent' AND i.created_at < TIMESTAMP '2026-06-01 09:00:00' AND coalesce(p.paid, 0) < i.total_amount
UNION ALL
SELECT 'reminder', a.id FROM appointments a
WHERE a.status = 'Scheduled'
  AND a.appointment_datetime BETWEEN TIMESTAMP '2026-07-02 08:00:00' AND TIMESTAMP '2026-07-02 10:00:00'
  AND NOT EXISTS (SELECT 1 FROM notifications n WHERE n.type = 'appointment_reminder'
                  AND n.related_table = 'appointments' AND n.related_id = a.id)
