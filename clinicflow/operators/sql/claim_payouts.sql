-- One insurance payment per accepted Approved or Paid decision, capped at the remaining balance.
WITH d AS (
  SELECT c.id AS claim_id, c.invoice_id, c.claim_number, c.approved_amount AS amount
  FROM insurance_claims c
  WHERE c.status IN ('Approved', 'Paid') AND c.approved_amount > 0
    AND c.id NOT IN (SELECT claim_id FROM payments WHERE claim_id IS NOT NULL)),
b AS (
  SELECT d.*, i.status AS inv_status,
         i.total_amount - coalesce((SELECT sum(amount) FROM payments y WHERE y.invoice_id = i.id), 0) AS bal,
         sum(d.amount) OVER (PARTITION BY d.invoice_id ORDER BY d.claim_id) AS c
  FROM d JOIN invoices i ON i.id = d.invoice_id),
p AS (SELECT *, bal - least(c - amount, bal) AS before, least(c, bal) - least(c - amount, bal) AS pay FROM b)
SELECT claim_id, invoice_id, pay AS amount, 'Insurance' AS payment_method, TIMESTAMP '2026-07-01 09:00:00' AS payment_date,
       'Insurance claim payment - ' || claim_number AS notes,
       CASE WHEN pay >= before THEN 'Paid' WHEN inv_status = 'Draft' THEN 'Sent' ELSE inv_status END AS invoice_status
FROM p WHERE before > 0 AND pay > 0
