-- Hard deletes from the change feed with restrict and set-null rules.
WITH req AS (SELECT DISTINCT table_name, record_id FROM row_changes WHERE op = 'DELETE'),
j AS (
  SELECT req.*,
    CASE table_name WHEN 'invoices' THEN record_id IN (SELECT id FROM invoices)
                    WHEN 'appointments' THEN record_id IN (SELECT id FROM appointments)
                    WHEN 'payments' THEN record_id IN (SELECT id FROM payments)
                    WHEN 'patient_insurance' THEN record_id IN (SELECT id FROM patient_insurance)
                    ELSE false END AS found,
    CASE WHEN table_name = 'appointments' AND record_id IN (SELECT appointment_id FROM treatment_records) THEN 'treatment_records'
         WHEN table_name = 'invoices' AND record_id IN (SELECT invoice_id FROM payments) THEN 'payments'
         WHEN table_name = 'invoices' AND record_id IN (SELECT invoice_id FROM insurance_claims) THEN 'insurance_claims'
         WHEN table_name = 'patient_insurance' AND record_id IN (SELECT patient_insurance_id FROM insurance_claims) THEN 'insurance_claims'
    END AS blocked_by
  FROM req)
SELECT table_name, record_id, found, blocked_by, found AND blocked_by IS NULL AS deleted,
       CASE WHEN found AND blocked_by IS NULL AND table_name = 'appointments'
            THEN (SELECT count(*) FROM invoices i WHERE i.appointment_id = j.record_id) ELSE 0 END AS nulled_invoices
FROM j
