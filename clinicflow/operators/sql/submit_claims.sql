-- Claims for unclaimed invoices of patients with an active policy (lowest-id policy).
WITH pol AS (SELECT patient_id, min(id) AS pid FROM patient_insurance WHERE is_active GROUP BY patient_id),
req AS (
  SELECT i.id AS invoice_id, pol.pid AS patient_insurance_id, i.total_amount AS claim_amount, i.total_amount AS total,
         coalesce(TRY_CAST(json_extract_string(pi.coverage_details, '$.max_claim') AS DECIMAL(20,2)), i.total_amount) AS cap
  FROM invoices i JOIN pol ON pol.patient_id = i.patient_id JOIN patient_insurance pi ON pi.id = pol.pid
  WHERE i.id NOT IN (SELECT invoice_id FROM insurance_claims WHERE invoice_id IS NOT NULL)),
c AS (SELECT *, CASE WHEN claim_amount > total THEN 'claim exceeds invoice total'
                     WHEN claim_amount > cap THEN 'claim exceeds policy maximum' END AS reason FROM req),
n AS (SELECT invoice_id, (SELECT max(id) FROM insurance_claims) + row_number() OVER (ORDER BY invoice_id) AS claim_id
      FROM c WHERE reason IS NULL)
SELECT c.invoice_id, c.patient_insurance_id, c.claim_amount, c.reason, n.claim_id,
       CASE WHEN n.claim_id IS NOT NULL THEN 'CLM-20260701-' ||
            lpad(CAST(n.claim_id AS VARCHAR), CAST(greatest(4, length(CAST(n.claim_id AS VARCHAR))) AS INTEGER), '0') END AS claim_number,
       CASE WHEN n.claim_id IS NOT NULL THEN 'Submitted' END AS status,
       CASE WHEN n.claim_id IS NOT NULL THEN 0 END AS approved_amount,
       CASE WHEN n.claim_id IS NOT NULL THEN TIMESTAMP '2026-07-01 09:00:00' END AS submission_date
FROM c LEFT JOIN n USING (invoice_id)
