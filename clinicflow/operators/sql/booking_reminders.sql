-- Reminders for appointment writes entering Scheduled 1 to 24 rounded hours ahead.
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
