-- One row for 2026-07-01: today's visits and invoicing, all-time open invoices and claims.
SELECT
  (SELECT count(*) FROM appointments WHERE CAST(appointment_datetime AS DATE) = DATE '2026-07-01') AS total,
  (SELECT count(*) FROM appointments WHERE CAST(appointment_datetime AS DATE) = DATE '2026-07-01' AND status = 'Scheduled') AS scheduled,
  (SELECT count(*) FROM appointments WHERE CAST(appointment_datetime AS DATE) = DATE '2026-07-01' AND status = 'Completed') AS completed,
  (SELECT count(*) FROM appointments WHERE CAST(appointment_datetime AS DATE) = DATE '2026-07-01' AND status = 'Cancelled') AS cancelled,
  (SELECT coalesce(sum(total_amount), 0) FROM invoices WHERE CAST(created_at AS DATE) = DATE '2026-07-01') AS today_revenue,
  (SELECT count(*) FROM invoices WHERE status IN ('Draft', 'Sent')) AS pending_invoices,
  (SELECT coalesce(sum(total_amount), 0) FROM invoices WHERE status IN ('Draft', 'Sent', 'Overdue')) AS outstanding_total,
  (SELECT count(*) FROM insurance_claims WHERE invoice_id IN (SELECT id FROM invoices)) AS insurance_claims
