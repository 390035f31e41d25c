-- Invoice status moves from the change feed judged against current statuses.
WITH req AS (
  SELECT DISTINCT seq, record_id AS invoice_id, json_extract_string(new_values, '$.status') AS target
  FROM row_changes WHERE table_name = 'invoices' AND op = 'UPDATE'
    AND json_extract_string(new_values, '$.status') IS DISTINCT FROM json_extract_string(old_values, '$.status')),
f AS (SELECT invoice_id, min(seq) AS first_seq FROM req GROUP BY invoice_id),
j AS (
  SELECT req.*, i.status AS cur, i.id AS found,
    CASE WHEN req.seq <> f.first_seq THEN 'duplicate'
         WHEN i.id IS NULL THEN 'not found'
         WHEN i.status IN ('Paid', 'Cancelled') THEN 'terminal'
         WHEN (i.status, req.target) IN (('Draft', 'Sent'), ('Draft', 'Cancelled'), ('Sent', 'Overdue'),
                                          ('Sent', 'Cancelled'), ('Overdue', 'Cancelled')) THEN NULL
         ELSE 'invalid transition' END AS reason
  FROM req JOIN f USING (invoice_id) LEFT JOIN invoices i ON i.id = req.invoice_id)
SELECT seq, invoice_id, target, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN target ELSE cur END AS new_status
FROM j
