-- Complete every visit: refuse completed, valueless or invoiced ones; invoice the rest.
WITH tot AS (SELECT appointment_id, sum(total_price) AS s FROM treatment_records GROUP BY appointment_id),
r AS (
  SELECT a.id AS appointment_id, a.status, coalesce(tot.s, 0) AS total,
    CASE WHEN a.status = 'Completed' THEN 'Appointment is already completed'
         WHEN coalesce(tot.s, 0) <= 0 THEN 'Cannot complete appointment without treatment records'
         WHEN EXISTS (SELECT 1 FROM invoices i WHERE i.appointment_id = a.id) THEN 'Invoice already exists for this appointment'
    END AS fail
  FROM (SELECT DISTINCT id, status FROM appointments) a LEFT JOIN tot ON tot.appointment_id = a.id),
n AS (SELECT appointment_id, (SELECT max(id) FROM invoices) + row_number() OVER (ORDER BY appointment_id) AS invoice_id
      FROM r WHERE fail IS NULL)
SELECT r.appointment_id, r.fail IS NULL AS success, coalesce(r.fail, 'Appointment completed successfully') AS message,
       CASE WHEN r.fail IS NULL THEN 'Completed' ELSE r.status END AS new_status, n.invoice_id,
       CASE WHEN n.invoice_id IS NOT NULL THEN 'INV-20260701-' ||
            lpad(CAST(n.invoice_id AS VARCHAR), CAST(greatest(4, length(CAST(n.invoice_id AS VARCHAR))) AS INTEGER), '0') END AS invoice_number,
       CASE WHEN r.fail IS NULL THEN r.total END AS total_amount
FROM r LEFT JOIN n USING (appointment_id)
