-- Digits-only phones with a local-number flag ('0' and nine digits).
SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits,
       CASE WHEN phone IS NULL THEN NULL ELSE regexp_full_match(regexp_replace(phone, '[^0-9]', '', 'g'), '0[0-9]{9}') END AS phone_valid,
       regexp_replace(emergency_contact_phone, '[^0-9]', '', 'g') AS contact_digits,
       CASE WHEN emergency_contact_phone IS NULL THEN NULL
            ELSE regexp_full_match(regexp_replace(emergency_contact_phone, '[^0-9]', '', 'g'), '0[0-9]{9}') END AS contact_valid
FROM patients
