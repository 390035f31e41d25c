-- Union of booking, invoice and policy notices over the distinct changes.
WITH bk AS (
WITH ch AS (SELECT DISTINCT * FROM row_changes WHERE table_name = 'appointments' AND op IN ('INSERT', 'UPDATE')),
w AS (SELECT seq, record_id, "at", json_extract_string(new_values, '$.status') AS new_status,
             json_extract_string(old_values, '$.status') AS old_status,
             CAST(json_extract(new_values, '$.patient_id') AS BIGINT) AS patient_id,
             CAST(json_extract_string(new_values, '$.appointment_datetime') AS TIMESTAMP) AS dt
      FROM ch),
h AS (SELECT *, round(CAST(epoch_us(dt) - epoch_us("at") AS DECIMAL(38,6)) / 3600000000, 0) AS hrs FROM w)
SELECT seq, 'appointment_reminder' AS type, patient_id AS recipient_id, 'patient' AS recipient_type,
       'Appointment Reminder' AS title,
       'You have an appointment scheduled for ' || strftime(dt, '%Y-%m-%d %H:%M') || '. Please arrive 15 minutes early.' AS message,
       'appointments' AS related_table, record_id AS related_id, dt - INTERVAL 24 HOUR AS scheduled_for
FROM h WHERE new_status = 'Scheduled' AND (old_status IS NULL OR old_status <> 'Scheduled') AND hrs BETWEEN 1 AND 24
),
inv AS (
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
),
pol AS (
WITH ch AS (SELECT DISTINCT * FROM row_changes WHERE table_name = 'patient_insurance' AND op IN ('INSERT', 'UPDATE')),
w AS (SELECT seq, record_id, CAST(json_extract(new_values, '$.patient_id') AS BIGINT) AS patient_id,
             TRY_CAST(json_extract_string(new_values, '$.expiration_date') AS DATE) - CAST("at" AS DATE) AS d
      FROM ch)
SELECT seq, 'insurance_expiring' AS type, patient_id AS recipient_id, 'patient' AS recipient_type,
       'Insurance Policy Expiring Soon' AS title,
       'Your insurance policy expires in ' || CAST(d AS VARCHAR) || ' days. Please renew your coverage.' AS message,
       'patient_insurance' AS related_table, record_id AS related_id
FROM w WHERE d BETWEEN 1 AND 30
)
SELECT seq, type, recipient_id, recipient_type, title, message, related_table, related_id, scheduled_for FROM bk
UNION ALL SELECT seq, type, recipient_id, recipient_type, title, message, related_table, related_id, CAST(NULL AS TIMESTAMP) FROM inv
UNION ALL SELECT seq, type, recipient_id, recipient_type, title, message, related_table, related_id, CAST(NULL AS TIMESTAMP) FROM pol
