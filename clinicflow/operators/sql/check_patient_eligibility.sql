-- Each visit's patient: exists, active, with name, phone and birth date; missing fields listed.
SELECT a.id, a.patient_id,
       CASE WHEN p.id IS NULL THEN 'patient not found'
            WHEN p.is_active = false THEN 'patient inactive'
            WHEN p.first_name IS NULL OR p.first_name = '' THEN 'first name required'
            WHEN p.last_name IS NULL OR p.last_name = '' THEN 'last name required'
            WHEN p.phone IS NULL OR p.phone = '' THEN 'phone required'
            WHEN p.date_of_birth IS NULL THEN 'date of birth required' END AS reason,
       CASE WHEN p.id IS NULL THEN []::VARCHAR[] ELSE list_filter([
            CASE WHEN p.first_name IS NULL OR p.first_name = '' THEN 'first_name' END,
            CASE WHEN p.last_name IS NULL OR p.last_name = '' THEN 'last_name' END,
            CASE WHEN p.phone IS NULL OR p.phone = '' THEN 'phone' END,
            CASE WHEN p.date_of_birth IS NULL THEN 'date_of_birth' END,
            CASE WHEN p.address IS NULL THEN 'address' END], lambda x: x IS NOT NULL) END AS missing_fields
FROM appointments a LEFT JOIN patients p ON p.id = a.patient_id
