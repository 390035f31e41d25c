-- First failing payment rule per payment.
SELECT y.id, y.invoice_id,
       CASE WHEN i.id IS NULL THEN 'invoice not found'
            WHEN i.status = 'Cancelled' THEN 'invoice cancelled'
            WHEN y.amount <= 0 THEN 'amount not positive'
            WHEN y.payment_method IN ('Credit Card', 'Debit Card', 'Bank Transfer')
                 AND (y.transaction_reference IS NULL OR y.transaction_reference = '') THEN 'reference required' END AS reason
FROM payments y LEFT JOIN invoices i ON i.id = y.invoice_id
