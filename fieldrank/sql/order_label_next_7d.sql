-- Whether an order follows one to seven days after each retailer-day.
WITH days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-24', DATE '2026-05-23', INTERVAL 1 DAY))
SELECT r.retailer_id, d.date,
  CASE WHEN EXISTS (SELECT 1 FROM visits v WHERE v.retailer_id = r.retailer_id AND v.converted = 1
                      AND datediff('day', d.date, v.visit_date) BETWEEN 1 AND 7) THEN 1 ELSE 0 END AS label_order_next_7d
FROM retailers r, days d
