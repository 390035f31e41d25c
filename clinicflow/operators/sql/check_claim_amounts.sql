-- Claims against invoice total and policy cap; approved amount of accepted claims filled from coverage.
WITH c AS (
  SELECT ic.*, i.total_amount AS total,
         coalesce(TRY_CAST(json_extract_string(pi.coverage_details, '$.coverage_percentage') AS DECIMAL(12,4)), 0) AS pct,
         coalesce(TRY_CAST(json_extract_string(pi.coverage_details, '$.max_claim') AS DECIMAL(20,2)), i.total_amount) AS cap
  FROM insurance_claims ic LEFT JOIN invoices i ON i.id = ic.invoice_id
  LEFT JOIN patient_insurance pi ON pi.id = ic.patient_insurance_id),
r AS (SELECT *, CASE WHEN claim_amount > total THEN 'claim exceeds invoice total'
                     WHEN claim_amount > cap THEN 'claim exceeds policy maximum' END AS reason FROM c)
SELECT id, reason,
       CASE WHEN reason IS NULL AND status = 'Approved' AND approved_amount = 0
            THEN CAST(round(CAST(claim_amount AS DECIMAL(20,2)) * pct / 100, 2) AS DECIMAL(10,2))
            ELSE approved_amount END AS approved_amount
FROM r
