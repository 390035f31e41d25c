-- All patients by last then first name (code point order, nulls first).
SELECT id, first_name, last_name, date_of_birth, gender, phone, email, registered_branch, is_active
FROM patients ORDER BY last_name COLLATE "C" NULLS FIRST, first_name COLLATE "C" NULLS FIRST, id
