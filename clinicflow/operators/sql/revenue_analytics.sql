-- Monthly invoicing and takings per branch of the billed visit since 2025-07-01.
WITH pay AS (
  SELECT invoice_id,
         sum(CASE WHEN payment_method = 'Cash' THEN amount ELSE 0 END) AS cash,
         sum(CASE WHEN payment_method IN ('Credit Card', 'Debit Card') THEN amount ELSE 0 END) AS card,
         sum(CASE WHEN payment_method = 'Insurance' THEN amount ELSE 0 END) AS ins
  FROM payments GROUP BY invoice_id),
inv AS (
  SELECT date_trunc('month', i.created_at) AS month, b.name AS branch_name, i.*, p.cash, p.card, p.ins
  FROM invoices i JOIN appointments a ON a.id = i.appointment_id JOIN branches b ON b.id = a.branch_id
  JOIN patients pt ON pt.id = i.patient_id LEFT JOIN pay p ON p.invoice_id = i.id)
SELECT month, branch_name, count(*) AS total_invoices, sum(total_amount) AS total_revenue,
       coalesce(sum(CASE WHEN status = 'Paid' THEN total_amount END), 0) AS collected_revenue,
       coalesce(sum(CASE WHEN status IN ('Draft', 'Sent', 'Overdue') THEN total_amount END), 0) AS outstanding_revenue,
       count(DISTINCT patient_id) AS unique_patients, round(avg(total_amount), 6) AS avg_invoice_amount,
       coalesce(sum(cash), 0) AS cash_revenue, coalesce(sum(card), 0) AS card_revenue,
       coalesce(sum(ins), 0) AS insurance_revenue
FROM inv WHERE month >= TIMESTAMP '2025-07-01 00:00:00'
GROUP BY month, branch_name ORDER BY month DESC, branch_name
