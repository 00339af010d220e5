-- Distinct order days of converted visits.
SELECT DISTINCT retailer_id, visit_date AS order_date FROM visits WHERE converted = 1
