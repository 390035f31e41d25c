-- Visits per branch by status with the completion rate in whole percent (half up).
WITH c AS (
  SELECT branch_id, count(*) AS total,
         sum(CASE WHEN status IN ('Scheduled', 'Confirmed') THEN 1 ELSE 0 END) AS scheduled,
         sum(CASE WHEN status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         sum(CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END) AS cancelled
  FROM appointments GROUP BY branch_id)
SELECT b.id AS branch_id, b.name AS branch,
       coalesce(c.total, 0) AS total, coalesce(c.scheduled, 0) AS scheduled,
       coalesce(c.completed, 0) AS completed, coalesce(c.cancelled, 0) AS cancelled,
       CASE WHEN coalesce(c.total, 0) = 0 THEN 0
            ELSE CAST((c.completed * 200 + c.total) // (2 * c.total) AS INTEGER) END AS completion_rate
FROM branches b LEFT JOIN c ON c.branch_id = b.id
ORDER BY b.name, b.id
