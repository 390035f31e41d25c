-- Receivables per branch and month.
WITH i AS (SELECT inv.id, a.branch_id, inv.total_amount, date_trunc('month', inv.created_at)::DATE AS month
           FROM invoices inv LEFT JOIN appointments a ON a.id = inv.appointment_id WHERE inv.status <> 'Cancelled'),
m AS (SELECT branch_id, month, total_amount AS billed, 0 AS collected FROM i
      UNION ALL
      SELECT i.branch_id, date_trunc('month', coalesce(p.payment_date, p.created_at))::DATE, 0, p.amount
      FROM payments p JOIN i ON i.id = p.invoice_id),
g AS (SELECT branch_id, unnest(generate_series(min(month), (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month
      FROM m GROUP BY branch_id),
s AS (SELECT g.branch_id, g.month, coalesce(sum(m.billed), 0) AS billed, coalesce(sum(m.collected), 0) AS collected
      FROM g LEFT JOIN m ON m.branch_id IS NOT DISTINCT FROM g.branch_id AND m.month = g.month GROUP BY ALL),
c AS (SELECT *, sum(billed - collected) OVER (PARTITION BY branch_id ORDER BY month) AS closing FROM s)
SELECT branch_id, month, (closing - billed + collected)::DECIMAL(20,2) AS opening, billed::DECIMAL(20,2) AS billed,
       collected::DECIMAL(20,2) AS collected, closing::DECIMAL(20,2) AS closing FROM c
