-- Visits of known retailers, re-sent copies collapsed to the earliest arrival.
SELECT visit_date, retailer_id, rep_id, duration_min, converted, order_value_inr, min(received_at) AS received_at
FROM visits
WHERE retailer_id IN (SELECT retailer_id FROM retailers)
GROUP BY visit_date, retailer_id, rep_id, duration_min, converted, order_value_inr
