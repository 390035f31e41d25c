-- Required columns that are null, one row per table, row and column.
SELECT 'branches' AS table_name, id AS row_id, c AS column_name FROM (
  SELECT id, unnest([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN address IS NULL THEN 'address' END]) AS c FROM branches) WHERE c IS NOT NULL
UNION SELECT 'medical_staff', id, c FROM (
  SELECT id, unnest([CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN username IS NULL THEN 'username' END,
                     CASE WHEN role IS NULL THEN 'role' END, CASE WHEN first_name IS NULL THEN 'first_name' END,
                     CASE WHEN last_name IS NULL THEN 'last_name' END, CASE WHEN branch_id IS NULL THEN 'branch_id' END]) AS c
  FROM medical_staff) WHERE c IS NOT NULL
UNION SELECT 'patients', id, c FROM (
  SELECT id, unnest([CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN last_name IS NULL THEN 'last_name' END,
                     CASE WHEN date_of_birth IS NULL THEN 'date_of_birth' END, CASE WHEN gender IS NULL THEN 'gender' END,
                     CASE WHEN address IS NULL THEN 'address' END,
                     CASE WHEN registered_branch IS NULL THEN 'registered_branch' END]) AS c FROM patients) WHERE c IS NOT NULL
UNION SELECT 'patient_insurance', id, c FROM (
  SELECT id, unnest([CASE WHEN patient_id IS NULL THEN 'patient_id' END, CASE WHEN provider_id IS NULL THEN 'provider_id' END,
                     CASE WHEN policy_number IS NULL THEN 'policy_number' END,
                     CASE WHEN expiration_date IS NULL THEN 'expiration_date' END]) AS c FROM patient_insurance) WHERE c IS NOT NULL
UNION SELECT 'treatments', id, c FROM (
  SELECT id, unnest([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN price IS NULL THEN 'price' END,
                     CASE WHEN category IS NULL THEN 'category' END]) AS c FROM treatments) WHERE c IS NOT NULL
UNION SELECT 'appointments', id, c FROM (
  SELECT id, unnest([CASE WHEN patient_id IS NULL THEN 'patient_id' END, CASE WHEN doctor_id IS NULL THEN 'doctor_id' END,
                     CASE WHEN branch_id IS NULL THEN 'branch_id' END,
                     CASE WHEN appointment_datetime IS NULL THEN 'appointment_datetime' END]) AS c FROM appointments) WHERE c IS NOT NULL
UNION SELECT 'treatment_records', id, c FROM (
  SELECT id, unnest([CASE WHEN appointment_id IS NULL THEN 'appointment_id' END, CASE WHEN treatment_id IS NULL THEN 'treatment_id' END,
                     CASE WHEN unit_price IS NULL THEN 'unit_price' END,
                     CASE WHEN recorded_by IS NULL THEN 'recorded_by' END]) AS c FROM treatment_records) WHERE c IS NOT NULL
UNION SELECT 'invoices', id, c FROM (
  SELECT id, unnest([CASE WHEN patient_id IS NULL THEN 'patient_id' END, CASE WHEN invoice_number IS NULL THEN 'invoice_number' END,
                     CASE WHEN total_amount IS NULL THEN 'total_amount' END]) AS c FROM invoices) WHERE c IS NOT NULL
UNION SELECT 'payments', id, c FROM (
  SELECT id, unnest([CASE WHEN invoice_id IS NULL THEN 'invoice_id' END, CASE WHEN amount IS NULL THEN 'amount' END,
                     CASE WHEN payment_method IS NULL THEN 'payment_method' END,
                     CASE WHEN processed_by IS NULL THEN 'processed_by' END]) AS c FROM payments) WHERE c IS NOT NULL
UNION SELECT 'insurance_claims', id, c FROM (
  SELECT id, unnest([CASE WHEN invoice_id IS NULL THEN 'invoice_id' END,
                     CASE WHEN patient_insurance_id IS NULL THEN 'patient_insurance_id' END,
                     CASE WHEN claim_number IS NULL THEN 'claim_number' END,
                     CASE WHEN claim_amount IS NULL THEN 'claim_amount' END]) AS c FROM insurance_claims) WHERE c IS NOT NULL
UNION SELECT 'notifications', id, c FROM (
  SELECT id, unnest([CASE WHEN type IS NULL THEN 'type' END, CASE WHEN title IS NULL THEN 'title' END,
                     CASE WHEN message IS NULL THEN 'message' END]) AS c FROM notifications) WHERE c IS NOT NULL
