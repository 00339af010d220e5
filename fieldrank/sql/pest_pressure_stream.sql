-- Final district-day pest pressure after all reports have arrived (days with at least one report).
WITH r AS (SELECT district, report_date FROM pest_reports WHERE severity IN ('medium', 'high')),
d AS (SELECT r.district, CAST(r.report_date + CAST(k AS INTEGER) AS DATE) AS date FROM r, range(0, 15) t(k))
SELECT district, date, COUNT(*) AS pest_pressure_14d FROM d GROUP BY district, date
