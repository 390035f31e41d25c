-- Policies expired before 2026-07-01 are flagged and returned inactive.
SELECT id, expiration_date, coalesce(expiration_date < DATE '2026-07-01', false) AS expired,
       CASE WHEN expiration_date < DATE '2026-07-01' THEN false ELSE is_active END AS is_active,
       CASE WHEN expiration_date < DATE '2026-07-01' THEN 'policy expired' END AS reason
FROM patient_insurance
