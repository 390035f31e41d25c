-- Rows repeating a unique value held by a lower id (usernames: by a lower user_id).
SELECT DISTINCT t.table_name, t.row_id, t.key_name FROM (
  SELECT 'branches' AS table_name, id AS row_id, 'id' AS key_name FROM branches GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'medical_staff', id, 'id' FROM medical_staff GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'patients', id, 'id' FROM patients GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'patient_insurance', id, 'id' FROM patient_insurance GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'treatments', id, 'id' FROM treatments GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'appointments', id, 'id' FROM appointments GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'treatment_records', id, 'id' FROM treatment_records GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'invoices', id, 'id' FROM invoices GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'payments', id, 'id' FROM payments GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'insurance_claims', id, 'id' FROM insurance_claims GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'notifications', id, 'id' FROM notifications GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'invoices', i.id, 'invoice_number' FROM invoices i
    WHERE i.invoice_number IS NOT NULL AND i.id > (SELECT min(j.id) FROM invoices j WHERE j.invoice_number = i.invoice_number)
  UNION ALL SELECT 'insurance_claims', c.id, 'claim_number' FROM insurance_claims c
    WHERE c.claim_number IS NOT NULL AND c.id > (SELECT min(d.id) FROM insurance_claims d WHERE d.claim_number = c.claim_number)
  UNION ALL SELECT 'medical_staff', s.id, 'license_number' FROM medical_staff s
    WHERE s.license_number IS NOT NULL AND s.id > (SELECT min(u.id) FROM medical_staff u WHERE u.license_number = s.license_number)
  UNION ALL SELECT 'medical_staff', s.id, 'username' FROM medical_staff s
    WHERE s.username IS NOT NULL AND s.user_id > (SELECT min(u.user_id) FROM medical_staff u WHERE u.username = s.username)
  UNION ALL SELECT 'patient_insurance', p.id, 'policy' FROM patient_insurance p
    WHERE p.patient_id IS NOT NULL AND p.provider_id IS NOT NULL AND p.policy_number IS NOT NULL
      AND p.id > (SELECT min(q.id) FROM patient_insurance q WHERE q.patient_id = p.patient_id
                  AND q.provider_id = p.provider_id AND q.policy_number = p.policy_number)
) t
