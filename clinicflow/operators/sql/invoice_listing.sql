-- Invoices of existing patients with their payments nested, oldest payment first.
WITH p AS (
  SELECT invoice_id, list(struct_pack(id := id, amount := amount, payment_method := payment_method,
                                      payment_date := payment_date, transaction_reference := transaction_reference,
                                      processed_by := processed_by) ORDER BY payment_date ASC NULLS FIRST, id) AS payments
  FROM payments GROUP BY invoice_id)
SELECT i.id, i.patient_id, i.appointment_id, i.invoice_number, i.total_amount, i.status, i.created_at,
       pt.first_name AS patient_first_name, pt.last_name AS patient_last_name, coalesce(p.payments, []) AS payments
FROM invoices i JOIN patients pt ON pt.id = i.patient_id LEFT JOIN p ON p.invoice_id = i.id
