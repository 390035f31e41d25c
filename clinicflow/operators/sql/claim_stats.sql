-- One row of claim totals (Paid counts as approved).
SELECT count(*) AS total_claims,
       sum(CASE WHEN status IN ('Submitted', 'Under Review') THEN 1 ELSE 0 END) AS submitted,
       sum(CASE WHEN status IN ('Approved', 'Paid') THEN 1 ELSE 0 END) AS approved,
       sum(CASE WHEN status = 'Rejected' THEN 1 ELSE 0 END) AS rejected,
       coalesce(sum(CASE WHEN status = 'Paid' THEN approved_amount END), 0) AS total_reimbursed
FROM insurance_claims
