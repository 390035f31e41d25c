-- Overdue invoices with contact, amount paid and whole 24-hour days since creation.
SELECT i.id, i.patient_id, i.invoice_number, i.total_amount, i.created_at,
       p.first_name AS patient_first_name, p.last_name AS patient_last_name, p.phone AS patient_phone,
       p.email AS patient_email,
       coalesce((SELECT sum(amount) FROM payments y WHERE y.invoice_id = i.id), 0) AS total_paid,
       CAST(floor((epoch(TIMESTAMP '2026-07-01 09:00:00') - epoch(i.created_at)) / 86400) AS BIGINT) AS days_overdue
FROM invoices i JOIN patients p ON p.id = i.patient_id
WHERE i.status = 'Overdue'
ORDER BY days_overdue DESC, i.id
