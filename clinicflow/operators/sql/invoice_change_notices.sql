-- Sent and overdue notices from invoice writes.
WITH ch AS (SELECT DISTINCT * FROM row_changes WHERE table_name = 'invoices' AND op IN ('INSERT', 'UPDATE')),
w AS (SELECT seq, record_id, json_extract_string(new_values, '$.status') AS new_status,
             json_extract_string(old_values, '$.status') AS old_status,
             CAST(json_extract(new_values, '$.patient_id') AS BIGINT) AS patient_id,
             CAST(floor((epoch("at") - epoch(CAST(json_extract_string(new_values, '$.created_at') AS TIMESTAMP))) / 86400) AS BIGINT) AS days_old
      FROM ch)
SELECT seq, 'invoice_sent' AS type, patient_id AS recipient_id, 'patient' AS recipient_type,
       'New Invoice Available' AS title,
       'A new invoice has been generated for your recent appointment. Please review and make payment.' AS message,
       'invoices' AS related_table, record_id AS related_id, false AS overdue
FROM w WHERE new_status = 'Sent' AND (old_status IS NULL OR old_status <> 'Sent')
UNION ALL
SELECT seq, 'invoice_overdue', patient_id, 'patient', 'Overdue Invoice Notice',
       'Your invoice has been outstanding for ' || CAST(days_old AS VARCHAR) || ' days. Please make payment immediately.',
       'invoices', record_id, true
FROM w WHERE new_status = 'Sent' AND days_old >= 30
