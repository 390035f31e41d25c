-- The rows of the tables split off from the flat ones, each with the lowest-id row it comes from.
SELECT 'addresses' AS table_name, 'branches' AS source_table, id AS source_id, address.line1 AS name FROM branches WHERE address.line1 <> ''
UNION ALL SELECT 'addresses', 'patients', id, address.line1 FROM patients WHERE address.line1 <> ''
UNION ALL SELECT 'patient_contacts', 'patients', id, coalesce(emergency_contact_name, '') FROM patients
  WHERE concat(emergency_contact_name, emergency_contact_phone, emergency_contact_relation) <> ''
UNION ALL SELECT 'users', 'medical_staff', min(id), arg_min(username, id) FROM medical_staff WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL SELECT 'specialties', 'medical_staff', min(id), specialty FROM medical_staff WHERE specialty <> '' GROUP BY specialty
UNION ALL SELECT 'treatment_categories', 'treatments', min(id), category FROM treatments WHERE category <> '' GROUP BY category
UNION ALL SELECT 'insurance_providers', 'patient_insurance', min(id), arg_min(provider_name, id) FROM patient_insurance
  WHERE provider_id IS NOT NULL GROUP BY provider_id
