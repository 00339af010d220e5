WITH recent AS (SELECT * FROM visits WHERE visit_date BETWEEN DATE '2026-04-23' AND DATE '2026-05-22'),
work AS (SELECT DISTINCT visit_date, retailer_id, rep_id, duration_min, converted, order_value_inr FROM recent),
beats AS (
    SELECT r.retailer_id, (SELECT max(a.rep_id) FROM rep_assignments a WHERE a.retailer_id = r.retailer_id AND a.assigned_from = (
        SELECT max(b.assigned_from) FROM rep_assignments b WHERE b.retailer_id = r.retailer_id AND b.assigned_from <= DATE '2026-05-22')) AS rep_id
    FROM retailers r),
everyone AS (SELECT rep_id FROM work UNION SELECT rep_id FROM beats),
counted AS (
    SELECT rep_id,
        (SELECT count(*) FROM work w WHERE w.rep_id = e.rep_id) AS n_visits,
        (SELECT count(*) FROM work w WHERE w.rep_id = e.rep_id AND converted = 1) AS n_orders,
        (SELECT coalesce(sum(order_value_inr), 0)::bigint FROM work w WHERE w.rep_id = e.rep_id AND converted = 1) AS order_value_inr,
        (SELECT count(*) FROM beats b WHERE b.rep_id = e.rep_id) AS assigned_retailers,
        (SELECT count(*) FROM beats b WHERE b.rep_id = e.rep_id AND b.retailer_id NOT IN (SELECT retailer_id FROM recent)) AS stale_retailers
    FROM everyone e WHERE rep_id IS NOT NULL)
SELECT rep_id, n_visits AS visits, n_orders AS orders, CASE WHEN n_visits > 0 THEN n_orders / n_visits END AS conversion_rate,
    order_value_inr, assigned_retailers, stale_retailers
FROM counted
