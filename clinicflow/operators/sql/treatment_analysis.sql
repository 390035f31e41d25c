-- Per treatment category: line count, quantity, revenue and mean unit price.
WITH r AS (
  SELECT t.category, tr.id, tr.quantity, tr.total_price, tr.unit_price
  FROM treatment_records tr JOIN treatments t ON t.id = tr.treatment_id),
agg AS (
  SELECT category, count(DISTINCT id) AS treatment_count, sum(quantity) AS total_quantity,
         sum(total_price) AS total_revenue, avg(unit_price) AS avg_price
  FROM r GROUP BY category)
SELECT c.category, coalesce(agg.treatment_count, 0) AS treatment_count,
       coalesce(agg.total_quantity, 0) AS total_quantity, coalesce(agg.total_revenue, 0) AS total_revenue,
       round(coalesce(agg.avg_price, 0), 6) AS avg_price
FROM (SELECT DISTINCT category FROM treatments) c LEFT JOIN agg ON agg.category = c.category
ORDER BY total_revenue DESC, c.category
