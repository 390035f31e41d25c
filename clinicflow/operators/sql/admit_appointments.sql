-- Booking requests admitted in id order per doctor; only accepted live requests block.
WITH RECURSIVE h AS (
  SELECT b.id AS branch_id, u.h.day_of_week AS dow, u.h.open_time AS o, u.h.close_time AS c
  FROM branches b, unnest(b.hours) AS u(h)),
a AS (
  SELECT a.*, CAST(dayofweek(appointment_datetime) AS INTEGER) AS dow,
         hour(appointment_datetime) * 3600 + minute(appointment_datetime) * 60 + second(appointment_datetime) AS secs,
         epoch_us(appointment_datetime) AS t,
         coalesce(status, 'Scheduled') NOT IN ('Cancelled', 'No Show') AS live,
         patient_id IS NULL OR doctor_id IS NULL OR branch_id IS NULL OR appointment_datetime IS NULL AS missing
  FROM appointments a),
chk AS (
  SELECT a.id, a.doctor_id, a.t, a.live, a.missing,
    coalesce(
      CASE WHEN a.type IN ('Emergency', 'Walk-in') THEN NULL
           WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.branch_id = a.branch_id AND h.dow = a.dow) THEN 'closed'
           WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.branch_id = a.branch_id AND h.dow = a.dow
                            AND h.o <= a.secs AND a.secs < h.c) THEN 'outside hours' END,
      CASE WHEN p.id IS NULL THEN 'patient not found'
           WHEN p.is_active = false THEN 'patient inactive'
           WHEN p.first_name IS NULL OR p.first_name = '' THEN 'first name required'
           WHEN p.last_name IS NULL OR p.last_name = '' THEN 'last name required'
           WHEN p.phone IS NULL OR p.phone = '' THEN 'phone required'
           WHEN p.date_of_birth IS NULL THEN 'date of birth required' END) AS later
  FROM a LEFT JOIN patients p ON p.id = a.patient_id),
q AS (SELECT *, row_number() OVER (PARTITION BY doctor_id ORDER BY id) AS rn FROM chk WHERE NOT missing),
fold AS (
  SELECT doctor_id, rn, id, false AS blocked, later,
         CASE WHEN later IS NULL AND live THEN [t] ELSE [] END AS times
  FROM q WHERE rn = 1
  UNION ALL
  SELECT q.doctor_id, q.rn, q.id,
         len(list_filter(f.times, lambda x: abs(x - q.t) <= 1800000000)) > 0,
         q.later,
         CASE WHEN len(list_filter(f.times, lambda x: abs(x - q.t) <= 1800000000)) = 0 AND q.later IS NULL AND q.live
              THEN list_append(f.times, q.t) ELSE f.times END
  FROM fold f JOIN q ON q.doctor_id = f.doctor_id AND q.rn = f.rn + 1),
decided AS (
  SELECT id, CASE WHEN blocked THEN 'conflict' ELSE later END AS reason FROM fold
  UNION ALL SELECT id, 'missing field' FROM chk WHERE missing)
SELECT id, reason IS NULL AS accepted, reason FROM decided
