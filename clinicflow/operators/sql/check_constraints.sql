-- Every appointment with the first schema rule it breaks.
WITH a AS (SELECT *, row_number() OVER (PARTITION BY id) AS copy FROM appointments),
r AS (
  SELECT a.id, CASE
    WHEN patient_id IS NULL THEN 'required:patient_id'
    WHEN doctor_id IS NULL THEN 'required:doctor_id'
    WHEN branch_id IS NULL THEN 'required:branch_id'
    WHEN appointment_datetime IS NULL THEN 'required:appointment_datetime'
    WHEN status NOT IN ('Scheduled', 'Confirmed', 'In Progress', 'Completed', 'Cancelled', 'No Show') THEN 'enum:status'
    WHEN type NOT IN ('Regular', 'Emergency', 'Walk-in', 'Follow-up') THEN 'enum:type'
    WHEN copy > 1 THEN 'unique:id'
    WHEN patient_id NOT IN (SELECT id FROM patients) THEN 'fk:patient_id'
    WHEN doctor_id NOT IN (SELECT id FROM medical_staff) THEN 'fk:doctor_id'
    WHEN branch_id NOT IN (SELECT id FROM branches) THEN 'fk:branch_id'
  END AS reason FROM a)
SELECT id, reason, reason IS NULL AS accepted FROM r
