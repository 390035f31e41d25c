-- Monthly visits per branch name and doctor specialty since 2025-07-01.
WITH a AS (
  SELECT date_trunc('month', a.appointment_datetime) AS month, b.name AS branch_name, s.specialty, a.status, a.type
  FROM appointments a JOIN branches b ON b.id = a.branch_id JOIN medical_staff s ON s.id = a.doctor_id),
g AS (
  SELECT month, branch_name, specialty, count(*) AS total_appointments,
         sum(CASE WHEN status = 'Scheduled' THEN 1 ELSE 0 END) AS scheduled_appointments,
         sum(CASE WHEN status = 'Completed' THEN 1 ELSE 0 END) AS completed_appointments,
         sum(CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END) AS cancelled_appointments,
         sum(CASE WHEN status = 'No Show' THEN 1 ELSE 0 END) AS no_show_appointments,
         sum(CASE WHEN type = 'Emergency' THEN 1 ELSE 0 END) AS emergency_appointments,
         sum(CASE WHEN type = 'Walk-in' THEN 1 ELSE 0 END) AS walk_in_appointments
  FROM a WHERE month >= TIMESTAMP '2025-07-01 00:00:00' GROUP BY month, branch_name, specialty)
SELECT *,
       (completed_appointments * 20000 + total_appointments) // (2 * total_appointments) / 100.0 AS completion_rate,
       (cancelled_appointments * 20000 + total_appointments) // (2 * total_appointments) / 100.0 AS cancellation_rate,
       (no_show_appointments * 20000 + total_appointments) // (2 * total_appointments) / 100.0 AS no_show_rate
FROM g ORDER BY month DESC, branch_name, specialty
