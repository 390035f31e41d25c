-- Per calendar day and branch name: visits by status, distinct patients and doctors.
SELECT CAST(a.appointment_datetime AS DATE) AS appointment_date, b.name AS branch_name,
       count(*) AS total_appointments,
       sum(CASE WHEN status = 'Scheduled' THEN 1 ELSE 0 END) AS scheduled,
       sum(CASE WHEN status = 'Completed' THEN 1 ELSE 0 END) AS completed,
       sum(CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END) AS cancelled,
       sum(CASE WHEN status = 'No Show' THEN 1 ELSE 0 END) AS no_show,
       count(DISTINCT a.patient_id) AS unique_patients, count(DISTINCT a.doctor_id) AS doctors_working
FROM appointments a JOIN branches b ON b.id = a.branch_id
GROUP BY 1, 2 ORDER BY 1 DESC, 2
