-- Takings of 2026-07-01 per payment method, in declared method order.
SELECT payment_method, sum(amount) AS total_amount, count(*) AS transaction_count,
       sum(amount) AS expected_total, 0 AS discrepancy
FROM payments WHERE CAST(payment_date AS DATE) = DATE '2026-07-01'
GROUP BY payment_method
ORDER BY coalesce(list_position(['Cash', 'Credit Card', 'Debit Card', 'Bank Transfer', 'Insurance', 'Cheque'],
                                payment_method), 7), payment_method
