-- Claims with invoice, policy terms and the invoice's payments nested, newest payment first.
WITH u AS (SELECT user_id, arg_min(username, id) AS username FROM medical_staff GROUP BY user_id),
p AS (
  SELECT y.invoice_id, list(struct_pack(id := y.id, amount := y.amount, payment_method := y.payment_method,
                                        payment_date := y.payment_date, processed_by_username := u.username)
                            ORDER BY y.payment_date DESC NULLS LAST, y.id DESC) AS payments
  FROM payments y LEFT JOIN u ON u.user_id = y.processed_by GROUP BY y.invoice_id)
SELECT c.id, c.claim_number, c.status, c.claim_amount, c.approved_amount, i.invoice_number, i.total_amount AS invoice_total,
       i.status AS invoice_status, pi.provider_name, pi.policy_number, pi.coverage_details, pi.expiration_date,
       pt.first_name AS patient_first_name, pt.last_name AS patient_last_name, coalesce(p.payments, []) AS payments
FROM insurance_claims c JOIN invoices i ON i.id = c.invoice_id JOIN patient_insurance pi ON pi.id = c.patient_insurance_id
JOIN patients pt ON pt.id = pi.patient_id LEFT JOIN p ON p.invoice_id = c.invoice_id
