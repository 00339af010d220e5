-- Reports of every severity dated on or after as_of - 14, by district, pest and severity.
SELECT district, pest, severity, COUNT(*) AS events FROM pest_reports
WHERE report_date >= DATE '2026-05-08' AND pest IS NOT NULL AND severity IS NOT NULL
GROUP BY district, pest, severity
