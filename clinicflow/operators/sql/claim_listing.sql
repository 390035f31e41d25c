-- Claims with invoice number, insurer and the policy holder's name.
SELECT c.id, c.invoice_id, c.patient_insurance_id, c.claim_number, c.claim_amount, c.approved_amount, c.status,
       c.submission_date, c.response_date, c.rejection_reason, i.invoice_number, pi.provider_id, pi.provider_name,
       p.first_name AS patient_first_name, p.last_name AS patient_last_name
FROM insurance_claims c JOIN invoices i ON i.id = c.invoice_id
JOIN patient_insurance pi ON pi.id = c.patient_insurance_id JOIN patients p ON p.id = pi.patient_id
ORDER BY c.submission_date DESC, c.id
