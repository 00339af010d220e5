-- Hit rate of the stand-in plan of ten on each Friday from 2026-03-06 to 2026-05-15.
WITH wl AS (
  SELECT district, date,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rain,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS hum
  FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
  WHERE rn = 1),
nd AS (SELECT DISTINCT week_start, district, CASE WHEN isnan(ndvi) THEN NULL ELSE ndvi END AS ndvi FROM ndvi),
days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-06', DATE '2026-05-16', INTERVAL 7 DAY)),
a AS (
  SELECT r.*, d.date,
    COALESCE((SELECT datediff('day', max(v.visit_date), d.date) FROM visits v
              WHERE v.retailer_id = r.retailer_id AND v.visit_date <= d.date),
             r.days_since_last_visit) AS days_since_visit,
    CASE WHEN EXISTS (SELECT 1 FROM visits v WHERE v.retailer_id = r.retailer_id AND v.converted = 1
                        AND datediff('day', d.date, v.visit_date) BETWEEN 1 AND 7) THEN 1 ELSE 0 END AS y,
    (SELECT COALESCE(SUM(CAST(round(w.rain * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = r.district AND w.date BETWEEN d.date - 6 AND d.date) AS rain_tenths,
    (SELECT COALESCE(SUM(CAST(round(w.hum * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = r.district AND w.date BETWEEN d.date - 6 AND d.date) AS hum_tenths,
    (SELECT COUNT(w.hum) FROM wl w
      WHERE w.district = r.district AND w.date BETWEEN d.date - 6 AND d.date) AS hum_n,
    (SELECT COUNT(*) FROM pest_reports p
      WHERE p.district = r.district AND p.severity IN ('medium', 'high')
        AND datediff('day', p.report_date, d.date) BETWEEN 0 AND 14) AS pest_pressure_14d,
    COALESCE((SELECT nd.ndvi FROM nd WHERE nd.district = r.district AND nd.week_start <= d.date
              ORDER BY nd.week_start DESC LIMIT 1), 0.3) AS ndvi
  FROM retailers r, days d),
s AS (
  SELECT date, retailer_id, y,
         (COALESCE(credit_score, 0)
          + COALESCE(90 * CASE tier WHEN 'A' THEN 3 WHEN 'B' THEN 2 WHEN 'C' THEN 1 END, 0)
          + CASE WHEN days_since_visit IS NULL THEN 0 ELSE 3 * least(days_since_visit, 60) END
          + CASE WHEN pest_pressure_14d IS NULL THEN 0 ELSE 60 * least(pest_pressure_14d, 3) END
          + CASE WHEN ndvi < 0.3 THEN 80 ELSE 0 END) / 10.0 AS score
  FROM a),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY score DESC, retailer_id) AS rk FROM s),
p AS (SELECT date, COUNT(*) AS planned, SUM(y) AS hits FROM r WHERE rk <= 10 GROUP BY date),
b AS (SELECT date, AVG(y) AS base_rate FROM s GROUP BY date)
SELECT p.date AS as_of, p.planned, CAST(p.hits AS BIGINT) AS hits, p.hits / CAST(p.planned AS DOUBLE) AS hit_rate,
       b.base_rate
FROM p JOIN b USING (date)
