-- Broken value checks, one row per table, row and rule.
SELECT 'treatments' AS table_name, id AS row_id, 'price' AS rule FROM treatments WHERE price < 0
UNION SELECT 'treatment_records', id, 'quantity' FROM treatment_records WHERE quantity <= 0
UNION SELECT 'treatment_records', id, 'unit_price' FROM treatment_records WHERE unit_price < 0
UNION SELECT 'treatment_records', id, 'total_price' FROM treatment_records WHERE total_price <> quantity * unit_price
UNION SELECT 'invoices', id, 'total_amount' FROM invoices WHERE total_amount < 0
UNION SELECT 'payments', id, 'amount' FROM payments WHERE amount <= 0
UNION SELECT 'insurance_claims', id, 'claim_amount' FROM insurance_claims WHERE claim_amount < 0
UNION SELECT 'insurance_claims', id, 'approved_amount' FROM insurance_claims WHERE approved_amount < 0
UNION SELECT 'patients', id, 'phone' FROM patients WHERE length(phone) > 15
UNION SELECT 'branches', id, 'hours' FROM (
  SELECT id, list_filter([h.day_of_week FOR h IN hours], lambda d: d IS NOT NULL) AS days FROM branches)
  WHERE len(list_filter(days, lambda d: d < 0 OR d > 6)) > 0 OR len(list_distinct(days)) < len(days)
