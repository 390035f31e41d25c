-- Active policies expiring between 2026-07-01 and 30 days later.
SELECT pi.id, pi.patient_id, pi.provider_id, pi.provider_name, pi.policy_number, pi.expiration_date,
       CAST(pi.expiration_date - DATE '2026-07-01' AS INTEGER) AS days_until_expiry,
       p.first_name, p.last_name, p.phone, p.email
FROM patient_insurance pi JOIN patients p ON p.id = pi.patient_id
WHERE pi.is_active AND pi.expiration_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
ORDER BY pi.expiration_date, pi.id
