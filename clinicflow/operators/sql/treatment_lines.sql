-- Treatment lines whose treatment and recorder exist, oldest first.
SELECT r.id, r.appointment_id, r.treatment_id, r.quantity, r.unit_price, r.total_price, r.consultation_notes,
       r.created_at, t.name AS treatment_name, t.category, s.first_name AS recorded_by_first_name,
       s.last_name AS recorded_by_last_name
FROM treatment_records r JOIN treatments t ON t.id = r.treatment_id JOIN medical_staff s ON s.id = r.recorded_by
ORDER BY r.created_at, r.id
