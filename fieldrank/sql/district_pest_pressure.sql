-- Medium or high reports per district dated on or after as_of - 14.
SELECT district, COUNT(*) AS pest_pressure_14d FROM pest_reports
WHERE severity IN ('medium', 'high') AND report_date >= DATE '2026-05-08'
GROUP BY district
