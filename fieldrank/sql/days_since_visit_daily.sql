-- Days since the latest visit on or before each day, else the master's value.
WITH days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-24', DATE '2026-05-23', INTERVAL 1 DAY))
SELECT r.retailer_id, d.date,
  COALESCE((SELECT datediff('day', max(v.visit_date), d.date) FROM visits v
            WHERE v.retailer_id = r.retailer_id AND v.visit_date <= d.date), r.days_since_last_visit) AS days_since_visit
FROM retailers r, days d
