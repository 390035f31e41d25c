-- Draft invoices for completed, unbilled visits with a positive treatment total.
WITH billable AS (
  SELECT a.id AS appointment_id, a.patient_id, sum(r.total_price) AS total
  FROM appointments a JOIN treatment_records r ON r.appointment_id = a.id
  WHERE a.status = 'Completed' AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.appointment_id = a.id)
  GROUP BY a.id, a.patient_id HAVING sum(r.total_price) > 0),
n AS (SELECT *, (SELECT max(id) FROM invoices) + row_number() OVER (ORDER BY appointment_id) AS new_id FROM billable)
SELECT new_id AS id, patient_id, appointment_id,
       'INV-20260701-' || lpad(CAST(new_id AS VARCHAR), CAST(greatest(4, length(CAST(new_id AS VARCHAR))) AS INTEGER), '0') AS invoice_number,
       total AS total_amount, 'Draft' AS status, TIMESTAMP '2026-07-01 09:00:00' AS created_at,
       TIMESTAMP '2026-07-01 09:00:00' AS updated_at
FROM n
