-- Reminders for Scheduled visits 23 to 25 hours ahead that have none.
SELECT 'appointment_reminder' AS type, a.patient_id AS recipient_id, 'patient' AS recipient_type,
       'Appointment Reminder' AS title,
       'You have an appointment scheduled for ' || strftime(a.appointment_datetime, '%Y-%m-%d %H:%M') ||
       '. Please arrive 15 minutes early.' AS message,
       'appointments' AS related_table, a.id AS related_id, 'pending' AS status,
       a.appointment_datetime - INTERVAL 24 HOUR AS scheduled_for
FROM appointments a
WHERE a.status = 'Scheduled'
  AND a.appointment_datetime BETWEEN TIMESTAMP '2026-07-02 08:00:00' AND TIMESTAMP '2026-07-02 10:00:00'
  AND NOT EXISTS (SELECT 1 FROM notifications n WHERE n.type = 'appointment_reminder'
                  AND n.related_table = 'appointments' AND n.related_id = a.id)
