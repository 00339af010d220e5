-- Final per-retailer recency after all visits have arrived; re-sent copies are one visit.
WITH v AS (SELECT DISTINCT visit_date, retailer_id, rep_id, duration_min, converted, order_value_inr FROM visits)
SELECT retailer_id, max(visit_date) AS last_visit_date, max(visit_date) FILTER (WHERE converted = 1) AS last_order_date,
       COUNT(*) AS visits, COUNT(*) FILTER (WHERE converted = 1) AS orders
FROM v GROUP BY retailer_id
