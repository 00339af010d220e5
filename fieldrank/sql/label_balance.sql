-- Size and positive rate of the training table (counted from the same rules).
WITH wl AS (
  SELECT DISTINCT district, date FROM weather),
days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-24', DATE '2026-05-23', INTERVAL 1 DAY)),
sp AS (SELECT r.retailer_id, d.date FROM retailers r, days d
       WHERE EXISTS (SELECT 1 FROM wl WHERE wl.district = r.district AND wl.date = d.date)),
lab AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM visits v WHERE v.retailer_id = sp.retailer_id AND v.converted = 1
                      AND datediff('day', sp.date, v.visit_date) BETWEEN 1 AND 7) THEN 1 ELSE 0 END AS y FROM sp)
SELECT COUNT(*) AS rows, CAST(COALESCE(SUM(y), 0) AS BIGINT) AS positives,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE SUM(y) / COUNT(*) END AS positive_rate
FROM lab
