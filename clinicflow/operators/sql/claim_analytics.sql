-- Monthly claim figures per insurer since midnight of 2026-07-01 minus 12 months.
WITH c AS (
  SELECT date_trunc('month', ic.submission_date) AS month, pi.provider_name, ic.*
  FROM insurance_claims ic JOIN patient_insurance pi ON pi.id = ic.patient_insurance_id),
g AS (
  SELECT month, provider_name, count(*) AS total_claims,
         sum(CASE WHEN status = 'Submitted' THEN 1 ELSE 0 END) AS submitted_claims,
         sum(CASE WHEN status = 'Approved' THEN 1 ELSE 0 END) AS approved_claims,
         sum(CASE WHEN status = 'Rejected' THEN 1 ELSE 0 END) AS rejected_claims,
         sum(CASE WHEN status = 'Paid' THEN 1 ELSE 0 END) AS paid_claims,
         sum(claim_amount) AS total_claim_amount, sum(approved_amount) AS total_approved_amount,
         round(avg(claim_amount), 6) AS avg_claim_amount, round(avg(approved_amount), 6) AS avg_approved_amount
  FROM c WHERE month >= TIMESTAMP '2025-07-01 00:00:00' GROUP BY month, provider_name)
SELECT *,
       ((approved_claims + paid_claims) * 20000 + total_claims) // (2 * total_claims) / 100.0 AS approval_rate,
       CASE WHEN total_claim_amount = 0 THEN 0
            ELSE (CAST(total_approved_amount * 100 AS HUGEINT) * 20000 + CAST(total_claim_amount * 100 AS HUGEINT))
                 // (2 * CAST(total_claim_amount * 100 AS HUGEINT)) / 100.0 END AS coverage_rate
FROM g ORDER BY month DESC, provider_name
