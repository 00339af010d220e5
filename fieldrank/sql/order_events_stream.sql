-- Final order-event table after all visits have arrived.
SELECT DISTINCT retailer_id, visit_date AS order_date FROM visits WHERE converted = 1
