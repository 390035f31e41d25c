-- Visits whose patient, doctor and branch exist, with their names, newest first.
SELECT a.id, a.patient_id, a.doctor_id, a.branch_id, a.appointment_datetime, a.status, a.type, a.notes,
       a.cancellation_reason, p.first_name AS patient_first_name, p.last_name AS patient_last_name,
       s.first_name AS doctor_first_name, s.last_name AS doctor_last_name, s.specialty, b.name AS branch_name
FROM appointments a JOIN patients p ON p.id = a.patient_id JOIN medical_staff s ON s.id = a.doctor_id
JOIN branches b ON b.id = a.branch_id
ORDER BY a.appointment_datetime DESC, a.id
