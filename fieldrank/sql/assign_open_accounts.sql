-- Compares every retailer without a rep with every retailer that has one.
WITH shops AS (
  SELECT r.retailer_id, radians(CASE WHEN isnan(lat) THEN NULL ELSE lat END) AS lat, radians(CASE WHEN isnan(lon) THEN NULL ELSE lon END) AS lon,
    (SELECT max(assigned_from) FROM rep_assignments a WHERE a.retailer_id = r.retailer_id AND assigned_from <= DATE '2026-05-22') AS since
  FROM retailers r),
covered AS (
  SELECT DISTINCT s.*, a.rep_id FROM shops s JOIN rep_assignments a ON a.retailer_id = s.retailer_id AND a.assigned_from = s.since
  WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
  SELECT o.retailer_id, c.retailer_id AS nearest_retailer_id, c.rep_id,
    2 * 6371 * asin(sqrt(least(1, sin((c.lat - o.lat) / 2) ** 2 + cos(o.lat) * cos(c.lat) * sin((c.lon - o.lon) / 2) ** 2))) AS distance_km
  FROM shops o, covered c WHERE o.since IS NULL AND o.lat IS NOT NULL AND o.lon IS NOT NULL),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY retailer_id ORDER BY distance_km, nearest_retailer_id) = 1)
SELECT s.retailer_id, b.rep_id, b.nearest_retailer_id, b.distance_km
FROM shops s LEFT JOIN best b USING (retailer_id) WHERE s.since IS NULL
