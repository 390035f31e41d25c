-- Versions of each record with the period in which they held.
WITH c AS (SELECT DISTINCT ON (seq) * FROM row_changes),
n AS (SELECT *, lead("at") OVER (PARTITION BY table_name, record_id ORDER BY "at", seq) AS valid_to FROM c)
SELECT seq, table_name, record_id, "at" AS valid_from, valid_to, valid_to IS NULL AS is_current,
       json_extract_string(new_values, '$.status') AS status, new_values AS image
FROM n WHERE op <> 'DELETE'
