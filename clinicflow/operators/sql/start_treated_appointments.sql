-- Visits with treatment lines: Scheduled moves to In Progress; lines on closed visits are refused.
SELECT a.id AS appointment_id, a.status AS old_status,
       CASE WHEN a.status = 'Scheduled' THEN 'In Progress' ELSE a.status END AS new_status,
       coalesce(a.status IN ('Cancelled', 'No Show'), false) AS refused
FROM appointments a WHERE a.id IN (SELECT appointment_id FROM treatment_records)
