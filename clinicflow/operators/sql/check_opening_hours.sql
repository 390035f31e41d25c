-- Visits booked while the branch is closed or outside its hours; emergencies and walk-ins pass.
WITH h AS (SELECT b.id AS branch_id, u.h.day_of_week AS dow, u.h.open_time AS o, u.h.close_time AS c
           FROM branches b, unnest(b.hours) AS u(h)),
a AS (SELECT id, branch_id, appointment_datetime, type, CAST(dayofweek(appointment_datetime) AS INTEGER) AS dow,
             hour(appointment_datetime) * 3600 + minute(appointment_datetime) * 60 + second(appointment_datetime) AS t
      FROM appointments)
SELECT a.id, a.branch_id, a.appointment_datetime,
       CASE WHEN a.type IN ('Emergency', 'Walk-in') THEN NULL
            WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.branch_id = a.branch_id AND h.dow = a.dow) THEN 'closed'
            WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.branch_id = a.branch_id AND h.dow = a.dow AND h.o <= a.t AND a.t < h.c)
              THEN 'outside hours' END AS reason
FROM a
