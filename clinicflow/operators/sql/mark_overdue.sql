-- Sent invoices created strictly before 30 days ago and not fully paid become Overdue.
SELECT i.id AS invoice_id, i.created_at, coalesce(p.paid, 0) AS total_paid, 'Overdue' AS new_status,
       TIMESTAMP '2026-07-01 09:00:00' AS updated_at
FROM invoices i LEFT JOIN (SELECT invoice_id, sum(amount) AS paid FROM payments GROUP BY invoice_id) p ON p.invoice_id = i.id
WHERE i.status = 'Sent' AND i.created_at < TIMESTAMP '2026-06-01 09:00:00' AND coalesce(p.paid, 0) < i.total_amount
