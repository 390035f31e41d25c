-- Staff with branch name, by first then last name.
SELECT s.id, s.user_id, s.username, s.role, s.first_name, s.last_name, s.specialty, s.license_number, s.phone,
       s.email, s.branch_id, s.is_active, b.name AS branch_name
FROM medical_staff s LEFT JOIN branches b ON b.id = s.branch_id
ORDER BY s.first_name, s.last_name, s.id
