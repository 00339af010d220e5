WITH plans AS (
    SELECT DISTINCT plan_date, retailer_id, rep_id, rank, priority_score FROM plan_history p
    WHERE plan_date <= DATE '2026-05-22' AND published_at = (
        SELECT max(published_at) FROM plan_history q WHERE q.plan_date = p.plan_date AND q.retailer_id = p.retailer_id)),
seen AS (SELECT * FROM visits WHERE visit_date <= DATE '2026-05-22')
SELECT plan_date, retailer_id, rep_id, rank, priority_score,
    EXISTS (FROM seen v WHERE v.retailer_id = p.retailer_id AND v.visit_date = p.plan_date AND v.rep_id = p.rep_id) AS visited,
    EXISTS (FROM seen v WHERE v.retailer_id = p.retailer_id AND v.visit_date = p.plan_date) AS visited_by_any,
    EXISTS (FROM seen v WHERE v.retailer_id = p.retailer_id AND v.visit_date = p.plan_date AND v.converted = 1) AS ordered_same_day,
    CASE WHEN EXISTS (FROM seen v WHERE v.retailer_id = p.retailer_id AND v.converted = 1
                      AND v.visit_date > p.plan_date AND v.visit_date <= p.plan_date + 7) THEN true
         WHEN plan_date + 7 <= DATE '2026-05-22' THEN false END AS ordered_next_7d
FROM plans p
