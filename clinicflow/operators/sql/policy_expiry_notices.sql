-- Expiry warnings for policy writes with 1 to 30 days left.
WITH ch AS (SELECT DISTINCT * FROM row_changes WHERE table_name = 'patient_insurance' AND op IN ('INSERT', 'UPDATE')),
w AS (SELECT seq, record_id, CAST(json_extract(new_values, '$.patient_id') AS BIGINT) AS patient_id,
             TRY_CAST(json_extract_string(new_values, '$.expiration_date') AS DATE) - CAST("at" AS DATE) AS d
      FROM ch)
SELECT seq, 'insurance_expiring' AS type, patient_id AS recipient_id, 'patient' AS recipient_type,
       'Insurance Policy Expiring Soon' AS title,
       'Your insurance policy expires in ' || CAST(d AS VARCHAR) || ' days. Please renew your coverage.' AS message,
       'patient_insurance' AS related_table, record_id AS related_id
FROM w WHERE d BETWEEN 1 AND 30
