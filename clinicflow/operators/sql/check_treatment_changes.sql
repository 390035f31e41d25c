-- Treatment lines as insert requests by their recorder.
SELECT r.id, r.appointment_id,
       CASE WHEN r.treatment_id IS NULL OR r.quantity IS NULL OR r.unit_price IS NULL THEN 'missing field'
            WHEN a.id IS NULL THEN 'visit not found'
            WHEN a.status IS NULL OR a.status NOT IN ('In Progress', 'Completed') THEN 'visit not open'
            WHEN a.doctor_id IS NULL OR r.recorded_by <> a.doctor_id THEN 'not the visit doctor'
            WHEN EXISTS (SELECT 1 FROM invoices i WHERE i.appointment_id = r.appointment_id) THEN 'visit invoiced' END AS reason
FROM treatment_records r LEFT JOIN appointments a ON a.id = r.appointment_id
