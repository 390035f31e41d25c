-- One opening-hours row per listed weekday of each branch document.
SELECT b.id AS branch_id, u.h.day_of_week, u.h.open_time, u.h.close_time
FROM branches b, unnest(b.hours) AS u(h)
