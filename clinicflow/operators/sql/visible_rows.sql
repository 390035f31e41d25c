-- Rows each scoped account may see.
WITH acc AS (
  SELECT user_id, arg_min(id, id) AS staff_id, arg_min(lower(role), id) AS role, arg_min(branch_id, id) AS branch_id
  FROM medical_staff WHERE lower(role) IN ('doctor', 'nurse', 'receptionist') GROUP BY user_id),
own AS (SELECT acc.user_id, a.id, a.patient_id FROM acc JOIN appointments a ON a.doctor_id = acc.staff_id WHERE acc.role = 'doctor')
SELECT DISTINCT * FROM (
  SELECT user_id, 'appointments' AS table_name, id AS row_id FROM own
  UNION ALL SELECT acc.user_id, 'appointments', a.id FROM acc JOIN appointments a ON a.branch_id = acc.branch_id WHERE acc.role <> 'doctor'
  UNION ALL SELECT own.user_id, 'treatment_records', r.id FROM own JOIN treatment_records r ON r.appointment_id = own.id
  UNION ALL SELECT own.user_id, 'invoices', i.id FROM own JOIN invoices i ON i.appointment_id = own.id
  UNION ALL SELECT user_id, 'patients', patient_id FROM own)
