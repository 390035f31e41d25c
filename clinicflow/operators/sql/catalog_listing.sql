-- Treatments, categories, specialties and insurers.
SELECT 'treatments' AS kind, id, name, category, price, is_active FROM treatments
UNION ALL SELECT DISTINCT 'categories', CAST(NULL AS BIGINT), category, CAST(NULL AS VARCHAR), CAST(NULL AS DECIMAL(10,2)), CAST(NULL AS BOOLEAN) FROM treatments
UNION ALL SELECT DISTINCT 'specialties', CAST(NULL AS BIGINT), specialty, NULL, NULL, NULL FROM medical_staff WHERE specialty IS NOT NULL
UNION ALL SELECT 'providers', provider_id, arg_min(provider_name, id), NULL, NULL, NULL FROM patient_insurance GROUP BY provider_id
