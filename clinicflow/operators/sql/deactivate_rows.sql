-- Policies named by delete changes become inactive.
SELECT id,
       CASE WHEN id IN (SELECT record_id FROM row_changes WHERE table_name = 'patient_insurance' AND op = 'DELETE')
            THEN false ELSE is_active END AS is_active,
       id IN (SELECT record_id FROM row_changes WHERE table_name = 'patient_insurance' AND op = 'DELETE') AS deactivated
FROM patient_insurance
