-- A receipt per payment whose invoice exists, with the amount paid up to and including it.
WITH u AS (SELECT user_id, arg_min(username, id) AS username FROM medical_staff GROUP BY user_id),
p AS (SELECT y.*, i.invoice_number, i.total_amount, i.patient_id FROM payments y JOIN invoices i ON i.id = y.invoice_id),
c AS (
  SELECT p.*, (SELECT sum(q.amount) FROM payments q WHERE q.invoice_id = p.invoice_id AND
                 ((p.payment_date IS NULL AND q.payment_date IS NULL) OR q.payment_date <= p.payment_date)) AS cumulative_paid
  FROM p)
SELECT c.id AS payment_id,
       CASE WHEN c.payment_date IS NULL THEN NULL
            ELSE 'REC-' || strftime(c.payment_date, '%Y%m%d') || '-' || lpad(CAST(c.id AS VARCHAR), CAST(greatest(4, length(CAST(c.id AS VARCHAR))) AS INTEGER), '0') END AS receipt_number,
       c.invoice_id, c.invoice_number, pt.first_name || ' ' || pt.last_name AS patient_name, c.total_amount,
       c.cumulative_paid, c.cumulative_paid - c.amount AS previous_balance, c.amount AS amount_paid,
       greatest(c.total_amount - c.cumulative_paid, 0) AS remaining_balance,
       coalesce(u.username, 'System') AS processed_by_name
FROM c LEFT JOIN patients pt ON pt.id = c.patient_id LEFT JOIN u ON u.user_id = c.processed_by
