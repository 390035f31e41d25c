-- Per patient and visit branch: invoiced, paid by insurers (Paid claims), paid directly.
WITH cl AS (
  SELECT invoice_id, sum(CASE WHEN status = 'Paid' THEN approved_amount END) AS covered, count(*) AS claims
  FROM insurance_claims GROUP BY invoice_id),
py AS (
  SELECT invoice_id, sum(amount) AS own, count(*) AS own_count
  FROM payments WHERE payment_method <> 'Insurance' GROUP BY invoice_id),
r AS (
  SELECT pt.id AS patient_id, b.name AS branch_name, i.total_amount, cl.covered, cl.claims, py.own, py.own_count
  FROM invoices i LEFT JOIN patients pt ON pt.id = i.patient_id
  LEFT JOIN appointments a ON a.id = i.appointment_id LEFT JOIN branches b ON b.id = a.branch_id
  LEFT JOIN cl ON cl.invoice_id = i.id LEFT JOIN py ON py.invoice_id = i.id),
g AS (
  SELECT patient_id, branch_name, sum(total_amount) AS total_amount, coalesce(sum(covered), 0) AS insurance_coverage,
         coalesce(sum(own), 0) AS out_of_pocket, coalesce(sum(claims), 0) AS claim_count,
         coalesce(sum(own_count), 0) AS payment_count
  FROM r GROUP BY patient_id, branch_name)
SELECT g.patient_id, pt.first_name || ' ' || pt.last_name AS patient_name, g.branch_name, g.total_amount,
       g.insurance_coverage, g.out_of_pocket, g.claim_count, g.payment_count,
       CASE WHEN g.total_amount > 0
            THEN (CAST(g.insurance_coverage * 100 AS HUGEINT) * 20000 + CAST(g.total_amount * 100 AS HUGEINT))
                 // (2 * CAST(g.total_amount * 100 AS HUGEINT)) / 100.0
            ELSE 0 END AS coverage_percentage
FROM g LEFT JOIN patients pt ON pt.id = g.patient_id
ORDER BY g.total_amount DESC
