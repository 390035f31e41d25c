-- Every patient's owed balance on open invoices; 0 when none is open.
WITH paid AS (SELECT invoice_id, sum(amount) AS paid FROM payments GROUP BY invoice_id),
owed AS (
  SELECT i.patient_id, sum(i.total_amount - coalesce(p.paid, 0)) AS outstanding
  FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
  WHERE i.status IN ('Draft', 'Sent', 'Overdue') GROUP BY i.patient_id)
SELECT pt.id AS patient_id, coalesce(o.outstanding, 0) AS outstanding
FROM patients pt LEFT JOIN owed o ON o.patient_id = pt.id
