-- Per patient: open invoices net of all their payments; only positive balances.
WITH paid AS (SELECT invoice_id, sum(amount) AS paid FROM payments GROUP BY invoice_id),
open_inv AS (
  SELECT i.*, coalesce(p.paid, 0) AS paid FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
  WHERE i.status IN ('Draft', 'Sent', 'Overdue') AND i.patient_id IN (SELECT id FROM patients)),
per AS (
  SELECT patient_id, count(*) AS total_invoices, sum(total_amount) AS total_amount, sum(paid) AS total_paid,
         max(created_at) AS last_invoice_date,
         min(CASE WHEN status = 'Overdue' THEN created_at END) AS oldest_overdue_date
  FROM open_inv GROUP BY patient_id)
SELECT per.patient_id, pt.first_name || ' ' || pt.last_name AS patient_name, pt.phone, pt.email,
       total_invoices, total_amount, total_paid, total_amount - total_paid AS outstanding_balance,
       last_invoice_date, oldest_overdue_date
FROM per JOIN patients pt ON pt.id = per.patient_id
WHERE total_amount - total_paid > 0
ORDER BY outstanding_balance DESC, oldest_overdue_date ASC NULLS LAST, patient_id
