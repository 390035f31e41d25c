-- One profile per patient with active policies nested by id.
WITH pol AS (
  SELECT patient_id, list(struct_pack(id := id, provider_id := provider_id, provider_name := provider_name,
                                      policy_number := policy_number, coverage_details := coverage_details,
                                      expiration_date := expiration_date) ORDER BY id) AS policies
  FROM patient_insurance WHERE is_active GROUP BY patient_id)
SELECT p.id, p.first_name, p.last_name, p.date_of_birth, p.phone, p.email, p.address, b.name AS branch_name,
       p.emergency_contact_name, p.emergency_contact_phone, p.emergency_contact_relation, coalesce(pol.policies, []) AS policies
FROM patients p LEFT JOIN branches b ON b.id = p.registered_branch LEFT JOIN pol ON pol.patient_id = p.id
