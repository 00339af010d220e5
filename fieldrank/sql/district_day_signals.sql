-- All point-in-time regional signals per retailer district and day of the training range.
WITH wl AS (
  SELECT district, date,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rain,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS hum
  FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
  WHERE rn = 1),
nd AS (SELECT DISTINCT week_start, district, CASE WHEN isnan(ndvi) THEN NULL ELSE ndvi END AS ndvi FROM ndvi),
days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-24', DATE '2026-05-23', INTERVAL 1 DAY)),
g AS (SELECT d.district, days.date FROM (SELECT DISTINCT district FROM retailers) d, days),
a AS (
  SELECT g.district, g.date,
    EXISTS (SELECT 1 FROM weather x WHERE x.district = g.district AND x.date = g.date) AS has_weather,
    (SELECT COALESCE(SUM(CAST(round(w.rain * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = g.district AND w.date BETWEEN g.date - 6 AND g.date) AS rain_tenths,
    (SELECT COALESCE(SUM(CAST(round(w.hum * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = g.district AND w.date BETWEEN g.date - 6 AND g.date) AS hum_tenths,
    (SELECT COUNT(w.hum) FROM wl w
      WHERE w.district = g.district AND w.date BETWEEN g.date - 6 AND g.date) AS hum_n,
    (SELECT COUNT(*) FROM pest_reports p
      WHERE p.district = g.district AND p.severity IN ('medium', 'high')
        AND datediff('day', p.report_date, g.date) BETWEEN 0 AND 14) AS pest_pressure_14d,
    COALESCE((SELECT nd.ndvi FROM nd WHERE nd.district = g.district AND nd.week_start <= g.date
              ORDER BY nd.week_start DESC LIMIT 1), 0.3) AS ndvi
  FROM g)
SELECT district, date, has_weather, rain_tenths / 10.0 AS rain_7d_mm,
       CASE WHEN hum_n = 0 THEN 0.0 ELSE
         (hum_tenths // hum_n + CASE WHEN 2 * (hum_tenths % hum_n) > hum_n THEN 1
                                     WHEN 2 * (hum_tenths % hum_n) < hum_n THEN 0
                                     ELSE (hum_tenths // hum_n) % 2 END) / 10.0 END AS humidity_7d_pct,
       pest_pressure_14d, ndvi
FROM a
