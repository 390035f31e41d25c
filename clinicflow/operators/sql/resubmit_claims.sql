-- Resubmit every Rejected claim as a new Submitted claim.
WITH r AS (SELECT DISTINCT id AS claim_id, status FROM insurance_claims),
n AS (SELECT claim_id, (SELECT max(id) FROM insurance_claims) + row_number() OVER (ORDER BY claim_id) AS new_claim_id
      FROM r WHERE status = 'Rejected')
SELECT r.claim_id, r.status = 'Rejected' AS success,
       CASE WHEN r.status = 'Rejected' THEN 'Claim resubmitted successfully'
            ELSE 'Only rejected claims can be resubmitted' END AS message,
       r.status AS original_status, n.new_claim_id,
       CASE WHEN n.new_claim_id IS NOT NULL THEN 'CLM-20260701-' ||
            lpad(CAST(n.new_claim_id AS VARCHAR), CAST(greatest(4, length(CAST(n.new_claim_id AS VARCHAR))) AS INTEGER), '0') END AS new_claim_number
FROM r LEFT JOIN n USING (claim_id)
