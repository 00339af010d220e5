-- Each week's figures from the visits, plans and pairs of retailer and report day themselves.
WITH once AS (SELECT DISTINCT visit_date, retailer_id, rep_id, duration_min, converted, order_value_inr FROM visits),
marked AS (
  SELECT date_trunc('week', visit_date)::date AS week_start, coalesce(converted = 1, false)::int AS ordered,
    EXISTS (SELECT 1 FROM plan_history p WHERE p.plan_date = o.visit_date AND p.retailer_id = o.retailer_id) AS planned
  FROM once o),
weeks AS (
  SELECT week_start, count(*) FILTER (planned) AS planned_visits, sum(ordered) FILTER (planned) AS planned_orders,
    count(*) FILTER (NOT planned) AS other_visits, sum(ordered) FILTER (NOT planned) AS other_orders
  FROM marked WHERE week_start + 6 < DATE '2026-05-22' GROUP BY week_start),
stale AS (
  SELECT week_start, (SELECT count(*) FROM retailers) AS shops,
    (SELECT count(DISTINCT v.retailer_id) FROM visits v SEMI JOIN retailers r ON r.retailer_id = v.retailer_id
     WHERE v.visit_date BETWEEN week_start - 23 AND week_start + 6) AS seen
  FROM weeks),
alerts AS (
  SELECT DISTINCT r.retailer_id, p.report_date FROM retailers r JOIN pest_reports p ON p.district = r.district AND p.crop = r.primary_crop
  WHERE p.severity IN ('medium', 'high')),
answered AS (
  SELECT date_trunc('week', report_date)::date AS week_start, count(*) AS pest_alerts,
    count(*) FILTER (EXISTS (SELECT 1 FROM visits v WHERE v.retailer_id = a.retailer_id AND v.visit_date IN (a.report_date, a.report_date + 1))) AS reached
  FROM alerts a GROUP BY 1)
SELECT week_start, planned_visits, CASE WHEN planned_visits > 0 THEN planned_orders::double / planned_visits END AS planned_conversion,
  other_visits, CASE WHEN other_visits > 0 THEN other_orders::double / other_visits END AS other_conversion,
  CASE WHEN shops > 0 THEN (shops - seen) / shops END AS stale_share,
  coalesce(pest_alerts, 0) AS pest_alerts, CASE WHEN pest_alerts > 0 THEN reached / pest_alerts END AS pest_reached
FROM weeks JOIN stale USING (week_start) LEFT JOIN answered USING (week_start)
