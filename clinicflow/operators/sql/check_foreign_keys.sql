-- References to missing parent rows (null passes).
SELECT 'medical_staff' AS table_name, id AS row_id, 'branch_id' AS column_name, branch_id AS value FROM medical_staff
  WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT id FROM branches)
UNION SELECT 'patients', id, 'registered_branch', registered_branch FROM patients
  WHERE registered_branch IS NOT NULL AND registered_branch NOT IN (SELECT id FROM branches)
UNION SELECT 'appointments', id, 'branch_id', branch_id FROM appointments
  WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT id FROM branches)
UNION SELECT 'patient_insurance', id, 'patient_id', patient_id FROM patient_insurance
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients)
UNION SELECT 'appointments', id, 'patient_id', patient_id FROM appointments
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients)
UNION SELECT 'invoices', id, 'patient_id', patient_id FROM invoices
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients)
UNION SELECT 'appointments', id, 'doctor_id', doctor_id FROM appointments
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT id FROM medical_staff)
UNION SELECT 'treatment_records', id, 'recorded_by', recorded_by FROM treatment_records
  WHERE recorded_by IS NOT NULL AND recorded_by NOT IN (SELECT id FROM medical_staff)
UNION SELECT 'treatment_records', id, 'appointment_id', appointment_id FROM treatment_records
  WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT id FROM appointments)
UNION SELECT 'invoices', id, 'appointment_id', appointment_id FROM invoices
  WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT id FROM appointments)
UNION SELECT 'treatment_records', id, 'treatment_id', treatment_id FROM treatment_records
  WHERE treatment_id IS NOT NULL AND treatment_id NOT IN (SELECT id FROM treatments)
UNION SELECT 'payments', id, 'invoice_id', invoice_id FROM payments
  WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices)
UNION SELECT 'insurance_claims', id, 'invoice_id', invoice_id FROM insurance_claims
  WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices)
UNION SELECT 'payments', id, 'processed_by', processed_by FROM payments
  WHERE processed_by IS NOT NULL AND processed_by NOT IN (SELECT user_id FROM medical_staff WHERE user_id IS NOT NULL)
UNION SELECT 'payments', id, 'claim_id', claim_id FROM payments
  WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT id FROM insurance_claims)
UNION SELECT 'insurance_claims', id, 'patient_insurance_id', patient_insurance_id FROM insurance_claims
  WHERE patient_insurance_id IS NOT NULL AND patient_insurance_id NOT IN (SELECT id FROM patient_insurance)
