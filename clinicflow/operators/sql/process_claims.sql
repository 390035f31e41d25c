-- Insurer decisions as recorded on claims, re-applied at 2026-07-01 09:00.
SELECT id AS claim_id,
       CASE WHEN status IN ('Approved', 'Paid') AND NOT coalesce(approved_amount > 0, false) THEN 'amount required'
            WHEN status = 'Rejected' AND (rejection_reason IS NULL OR trim(rejection_reason) = '')
              THEN 'rejection reason required' END AS reason_refused,
       status, approved_amount, rejection_reason,
       CASE WHEN (status IN ('Approved', 'Paid') AND NOT coalesce(approved_amount > 0, false))
              OR (status = 'Rejected' AND (rejection_reason IS NULL OR trim(rejection_reason) = ''))
            THEN response_date ELSE TIMESTAMP '2026-07-01 09:00:00' END AS response_date
FROM insurance_claims WHERE status IN ('Approved', 'Paid', 'Rejected')
