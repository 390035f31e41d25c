-- One Draft invoice per visit that the feed reports completed, that has lines to bill and no stored invoice.
WITH changes AS (SELECT DISTINCT ON (seq) * FROM row_changes WHERE table_name = 'appointments' AND op = 'UPDATE'),
completing AS (
  SELECT record_id AS appointment_id, seq, "at", TRY_CAST(json_extract_string(new_values, '$.patient_id') AS BIGINT) AS patient_id
  FROM changes
  WHERE json_extract_string(new_values, '$.status') = 'Completed'
    AND json_extract_string(old_values, '$.status') IS DISTINCT FROM 'Completed'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq) = 1),
totals AS (SELECT appointment_id, sum(total_price) AS total FROM treatment_records GROUP BY 1 HAVING sum(total_price) > 0)
SELECT c.appointment_id, c.seq, c.patient_id,
       'INV-' || strftime(c."at", '%Y%m%d') || '-V' || c.appointment_id AS invoice_number,
       CAST(t.total AS DECIMAL(10,2)) AS total_amount, 'Draft' AS status, c."at" AS created_at
FROM completing c JOIN totals t USING (appointment_id)
WHERE c.appointment_id NOT IN (SELECT appointment_id FROM invoices WHERE appointment_id IS NOT NULL)
