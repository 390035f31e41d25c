-- Enumerated values outside their declared lists (exact text; nulls not checked).
SELECT 'medical_staff' AS table_name, id AS row_id, 'role' AS column_name, role AS value FROM medical_staff
  WHERE role NOT IN ('admin', 'doctor', 'nurse', 'receptionist', 'manager')
UNION SELECT 'appointments', id, 'status', status FROM appointments
  WHERE status NOT IN ('Scheduled', 'Confirmed', 'In Progress', 'Completed', 'Cancelled', 'No Show')
UNION SELECT 'appointments', id, 'type', type FROM appointments
  WHERE type NOT IN ('Regular', 'Emergency', 'Walk-in', 'Follow-up')
UNION SELECT 'invoices', id, 'status', status FROM invoices
  WHERE status NOT IN ('Draft', 'Sent', 'Paid', 'Overdue', 'Cancelled')
UNION SELECT 'payments', id, 'payment_method', payment_method FROM payments
  WHERE payment_method NOT IN ('Cash', 'Credit Card', 'Debit Card', 'Bank Transfer', 'Insurance', 'Cheque')
UNION SELECT 'insurance_claims', id, 'status', status FROM insurance_claims
  WHERE status NOT IN ('Submitted', 'Under Review', 'Approved', 'Rejected', 'Paid', 'Cancelled')
