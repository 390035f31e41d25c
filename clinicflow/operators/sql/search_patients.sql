-- Up to 20 active patients whose first, last or full name contains "an", ignoring case.
SELECT id, first_name, last_name, phone, email, date_of_birth FROM patients
WHERE is_active AND (lower(first_name) LIKE '%an%' OR lower(last_name) LIKE '%an%'
                     OR lower(first_name || ' ' || last_name) LIKE '%an%')
ORDER BY first_name COLLATE "C" NULLS FIRST, last_name COLLATE "C" NULLS FIRST, id LIMIT 20
