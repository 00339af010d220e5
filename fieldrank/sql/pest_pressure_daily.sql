-- Medium/high reports over the fifteen days ending on each day, per retailer district.
WITH days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-24', DATE '2026-05-23', INTERVAL 1 DAY)),
g AS (SELECT d.district, days.date FROM (SELECT DISTINCT district FROM retailers) d, days)
SELECT g.district, g.date,
  (SELECT COUNT(*) FROM pest_reports p WHERE p.district = g.district AND p.severity IN ('medium', 'high')
     AND datediff('day', p.report_date, g.date) BETWEEN 0 AND 14) AS pest_pressure_14d
FROM g
