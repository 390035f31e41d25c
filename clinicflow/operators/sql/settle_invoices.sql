-- Invoices with payments: Paid when all payments cover the total, otherwise Sent.
SELECT i.id AS invoice_id, i.status AS old_status, p.total_paid,
       CASE WHEN p.total_paid >= i.total_amount THEN 'Paid' ELSE 'Sent' END AS new_status
FROM invoices i JOIN (SELECT invoice_id, sum(amount) AS total_paid FROM payments GROUP BY invoice_id) p
  ON p.invoice_id = i.id
