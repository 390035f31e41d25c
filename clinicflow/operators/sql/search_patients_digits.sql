-- Active patients whose id or phone matches a number.
SELECT id, first_name, last_name, phone, email, date_of_birth FROM patients
WHERE is_active AND (id = 42 OR contains(phone, '42')) ORDER BY id LIMIT 20
