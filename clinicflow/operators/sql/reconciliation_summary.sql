-- One row: the day's transactions, amount and methods used (zeros on an empty day).
SELECT DATE '2026-07-01' AS date, count(*) AS total_transactions, coalesce(sum(amount), 0) AS total_amount,
       count(DISTINCT payment_method) AS methods
FROM payments WHERE CAST(payment_date AS DATE) = DATE '2026-07-01'
