-- The change feed as audit rows, newest write first.
SELECT DISTINCT seq AS audit_id, op AS action, table_name, CAST(record_id AS VARCHAR) AS record_id, old_values,
       new_values, user_id, "at" AS "timestamp"
FROM row_changes ORDER BY "timestamp" DESC, audit_id DESC
