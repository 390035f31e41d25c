-- Payments admitted in id order per invoice; refused amounts never count.
WITH RECURSIVE chk AS (
  SELECT y.id, y.invoice_id, y.amount, i.total_amount AS total,
         CASE WHEN i.id IS NULL THEN 'invoice not found'
              WHEN i.status = 'Cancelled' THEN 'invoice cancelled'
              WHEN y.amount <= 0 THEN 'amount not positive'
              WHEN y.payment_method IN ('Credit Card', 'Debit Card', 'Bank Transfer')
                   AND (y.transaction_reference IS NULL OR y.transaction_reference = '') THEN 'reference required' END AS r,
         row_number() OVER (PARTITION BY y.invoice_id ORDER BY y.id) AS rn
  FROM payments y LEFT JOIN invoices i ON i.id = y.invoice_id),
fold AS (
  SELECT invoice_id, rn, id,
         r IS NULL AND amount <= total AS accepted,
         CASE WHEN r IS NOT NULL THEN r WHEN amount <= total THEN NULL ELSE 'overpayment' END AS reason,
         CAST(CASE WHEN r IS NULL AND amount <= total THEN amount ELSE 0 END AS DECIMAL(20,2)) AS acc
  FROM chk WHERE rn = 1
  UNION ALL
  SELECT c.invoice_id, c.rn, c.id,
         c.r IS NULL AND f.acc + c.amount <= c.total,
         CASE WHEN c.r IS NOT NULL THEN c.r WHEN f.acc + c.amount <= c.total THEN NULL ELSE 'overpayment' END,
         CAST(CASE WHEN c.r IS NULL AND f.acc + c.amount <= c.total THEN f.acc + c.amount ELSE f.acc END AS DECIMAL(20,2))
  FROM fold f JOIN chk c ON c.invoice_id = f.invoice_id AND c.rn = f.rn + 1)
SELECT id, invoice_id, coalesce(accepted, false) AS accepted, reason, acc AS accepted_total FROM fold
