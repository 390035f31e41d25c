-- Payments with the processing account's username, newest first.
WITH u AS (SELECT user_id, arg_min(username, id) AS username FROM medical_staff GROUP BY user_id)
SELECT y.id, y.invoice_id, y.amount, y.payment_method, y.payment_date, y.transaction_reference, y.processed_by,
       y.notes, y.claim_id, u.username AS processed_by_username
FROM payments y LEFT JOIN u ON u.user_id = y.processed_by
ORDER BY y.payment_date DESC NULLS LAST, y.id DESC
