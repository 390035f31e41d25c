-- Overdue notices for Sent invoices older than 30 days that have none.
SELECT 'invoice_overdue' AS type, i.patient_id AS recipient_id, 'patient' AS recipient_type,
       'Overdue Invoice Notice' AS title,
       'Your invoice has been outstanding for ' ||
       CAST(CAST(floor((epoch(TIMESTAMP '2026-07-01 09:00:00') - epoch(i.created_at)) / 86400) AS BIGINT) AS VARCHAR) ||
       ' days. Please make payment immediately.' AS message,
       'invoices' AS related_table, i.id AS related_id, 'pending' AS status, CAST(NULL AS TIMESTAMP) AS scheduled_for
FROM invoices i
WHERE i.status = 'Sent' AND i.created_at < TIMESTAMP '2026-06-01 09:00:00'
  AND NOT EXISTS (SELECT 1 FROM notifications n WHERE n.type = 'invoice_overdue'
                  AND n.related_table = 'invoices' AND n.related_id = i.id)
