-- One document per invoice: patient, optional visit and doctor, payments and items.
WITH p AS (
  SELECT invoice_id, list(struct_pack(id := id, amount := amount, payment_method := payment_method,
                                      payment_date := payment_date) ORDER BY payment_date DESC NULLS LAST, id DESC) AS payments
  FROM payments GROUP BY invoice_id),
it AS (
  SELECT r.appointment_id, list(struct_pack(id := r.id, treatment_name := t.name, quantity := r.quantity,
                                           unit_price := r.unit_price, total_price := r.total_price)
                               ORDER BY r.created_at, r.id) AS items
  FROM treatment_records r LEFT JOIN treatments t ON t.id = r.treatment_id GROUP BY r.appointment_id)
SELECT i.id, i.invoice_number, i.total_amount, i.status, i.created_at, pt.first_name AS patient_first_name,
       pt.last_name AS patient_last_name, pt.phone AS patient_phone, pt.email AS patient_email,
       a.appointment_datetime, a.type AS appointment_type, s.first_name AS doctor_first_name,
       s.last_name AS doctor_last_name, coalesce(p.payments, []) AS payments, coalesce(it.items, []) AS items
FROM invoices i JOIN patients pt ON pt.id = i.patient_id LEFT JOIN appointments a ON a.id = i.appointment_id
LEFT JOIN medical_staff s ON s.id = a.doctor_id LEFT JOIN p ON p.invoice_id = i.id
LEFT JOIN it ON it.appointment_id = i.appointment_id
