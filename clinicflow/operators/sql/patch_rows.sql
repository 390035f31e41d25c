-- Invoices patched by the feed's UPDATE images: latest non-null value per column wins.
WITH p AS (
  SELECT DISTINCT seq, record_id AS id,
         CAST(json_extract(new_values, '$.patient_id') AS BIGINT) AS patient_id,
         CAST(json_extract(new_values, '$.appointment_id') AS BIGINT) AS appointment_id,
         json_extract_string(new_values, '$.invoice_number') AS invoice_number,
         TRY_CAST(json_extract_string(new_values, '$.total_amount') AS DECIMAL(10,2)) AS total_amount,
         json_extract_string(new_values, '$.status') AS status
  FROM row_changes WHERE table_name = 'invoices' AND op = 'UPDATE'),
l AS (
  SELECT id, arg_max(patient_id, seq) FILTER (WHERE patient_id IS NOT NULL) AS patient_id,
         arg_max(appointment_id, seq) FILTER (WHERE appointment_id IS NOT NULL) AS appointment_id,
         arg_max(invoice_number, seq) FILTER (WHERE invoice_number IS NOT NULL) AS invoice_number,
         arg_max(total_amount, seq) FILTER (WHERE total_amount IS NOT NULL) AS total_amount,
         arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS status
  FROM p GROUP BY id)
SELECT i.id, coalesce(l.patient_id, i.patient_id) AS patient_id, coalesce(l.appointment_id, i.appointment_id) AS appointment_id,
       coalesce(l.invoice_number, i.invoice_number) AS invoice_number, coalesce(l.total_amount, i.total_amount) AS total_amount,
       coalesce(l.status, i.status) AS status, i.created_at,
       CASE WHEN l.id IS NOT NULL THEN TIMESTAMP '2026-07-01 09:00:00' ELSE i.updated_at END AS updated_at
FROM invoices i LEFT JOIN l ON l.id = i.id
