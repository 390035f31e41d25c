-- Per live visit: other live visits of its doctor within 30 minutes either side, inclusive.
WITH live AS (
  SELECT id, doctor_id, appointment_datetime FROM appointments
  WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'No Show')
    AND doctor_id IS NOT NULL AND appointment_datetime IS NOT NULL)
SELECT a.id, a.doctor_id, a.appointment_datetime,
       (SELECT count(*) FROM live b WHERE b.doctor_id = a.doctor_id AND b.id <> a.id
          AND abs(epoch(b.appointment_datetime) - epoch(a.appointment_datetime)) <= 1800) AS conflicts
FROM live a
