-- Cancel with a reason or mark No Show, for the visits already recorded so.
SELECT id AS appointment_id, CASE WHEN status = 'Cancelled' THEN 'cancel' ELSE 'no_show' END AS action,
       CASE WHEN status = 'Cancelled' AND (cancellation_reason IS NULL OR trim(cancellation_reason) = '')
            THEN 'Cancellation reason is required' END AS refused_reason,
       status,
       CASE WHEN status = 'Cancelled' THEN cancellation_reason
            WHEN cancellation_reason IS NULL OR cancellation_reason = '' THEN 'Patient did not show up for appointment'
            ELSE cancellation_reason END AS cancellation_reason,
       CASE WHEN status = 'Cancelled' AND (cancellation_reason IS NULL OR trim(cancellation_reason) = '')
            THEN updated_at ELSE TIMESTAMP '2026-07-01 09:00:00' END AS updated_at
FROM appointments WHERE status IN ('Cancelled', 'No Show')
