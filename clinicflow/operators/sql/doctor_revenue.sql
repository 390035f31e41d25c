-- Per doctor: distinct visits and gross revenue of invoices linked by appointment id.
WITH v AS (
  SELECT a.doctor_id, a.id, a.status, i.total_amount, i.status AS inv_status
  FROM appointments a LEFT JOIN invoices i ON i.appointment_id = a.id),
agg AS (
  SELECT doctor_id, count(DISTINCT id) AS total_appointments,
         count(DISTINCT CASE WHEN status = 'Completed' THEN id END) AS completed_appointments,
         sum(total_amount) AS total_revenue,
         sum(CASE WHEN inv_status = 'Paid' THEN total_amount END) AS collected_revenue,
         sum(CASE WHEN inv_status IN ('Draft', 'Sent', 'Overdue') THEN total_amount END) AS outstanding_revenue
  FROM v GROUP BY doctor_id)
SELECT s.id AS doctor_id, s.first_name || ' ' || s.last_name AS doctor_name,
       coalesce(s.specialty, 'General') AS specialty, b.name AS branch_name,
       coalesce(agg.total_appointments, 0) AS total_appointments,
       coalesce(agg.completed_appointments, 0) AS completed_appointments,
       coalesce(agg.total_revenue, 0) AS total_revenue,
       coalesce(agg.collected_revenue, 0) AS collected_revenue,
       coalesce(agg.outstanding_revenue, 0) AS outstanding_revenue
FROM medical_staff s LEFT JOIN branches b ON b.id = s.branch_id
LEFT JOIN agg ON agg.doctor_id = s.id
WHERE lower(s.role) = 'doctor'
ORDER BY total_revenue DESC, doctor_id
