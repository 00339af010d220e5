-- Every pest report row, unchanged.
SELECT report_date, district, crop, pest, severity, fields_affected, received_at FROM pest_reports
