-- Latest change per record (by seq); deletes mean absent.
WITH ch AS (SELECT DISTINCT * FROM row_changes),
last AS (SELECT table_name, record_id, max(seq) AS last_seq FROM ch GROUP BY table_name, record_id)
SELECT l.table_name, l.record_id, l.last_seq, c.op AS last_op, c.op <> 'DELETE' AS present,
       CASE WHEN c.op <> 'DELETE' THEN json_extract_string(c.new_values, '$.status') END AS status,
       CASE WHEN c.op <> 'DELETE' THEN c.new_values END AS image
FROM last l JOIN ch c ON c.seq = l.last_seq
