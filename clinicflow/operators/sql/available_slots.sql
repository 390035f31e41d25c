-- Free half-hour slots for each (doctor, branch, date) with a visit at or after 2026-07-01 09:00.
WITH req AS (
  SELECT DISTINCT doctor_id, branch_id, CAST(appointment_datetime AS DATE) AS d FROM appointments
  WHERE appointment_datetime >= TIMESTAMP '2026-07-01 09:00:00'),
h AS (SELECT b.id AS branch_id, u.h.day_of_week AS dow, u.h.open_time // 60 AS om, u.h.close_time AS cs
      FROM branches b, unnest(b.hours) AS u(h)),
cand AS (
  SELECT DISTINCT req.doctor_id, req.branch_id, req.d, m FROM req
  JOIN h ON h.branch_id = req.branch_id AND h.dow = dayofweek(req.d),
  LATERAL (SELECT unnest(list_distinct(list_concat(
      [h.om], CASE WHEN h.om % 60 < 30 THEN [h.om + 30] ELSE [] END,
      [g FOR g IN range(0, 1440, 30) IF g >= CASE WHEN h.om % 60 = 0 THEN h.om ELSE (h.om // 60 + 1) * 60 END]))) AS m) s
  WHERE m * 60 < h.cs),
busy AS (
  SELECT doctor_id, CAST(appointment_datetime AS DATE) AS d, hour(appointment_datetime) * 60 + minute(appointment_datetime) AS v
  FROM appointments WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'No Show') AND appointment_datetime IS NOT NULL)
SELECT c.doctor_id, c.branch_id, c.d AS date, CAST(c.d AS TIMESTAMP) + to_minutes(CAST(c.m AS BIGINT)) AS slot
FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.doctor_id = c.doctor_id AND b.d = c.d AND abs(b.v - c.m) < 30)
