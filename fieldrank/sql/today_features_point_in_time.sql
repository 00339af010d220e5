-- Today's features per retailer computed with the training rules for 2026-05-22.
WITH wl AS (
  SELECT district, date,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rain,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS hum
  FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
  WHERE rn = 1),
nd AS (SELECT DISTINCT week_start, district, CASE WHEN isnan(ndvi) THEN NULL ELSE ndvi END AS ndvi FROM ndvi),
a AS (
  SELECT r.*,
    COALESCE((SELECT datediff('day', max(v.visit_date), DATE '2026-05-22') FROM visits v
              WHERE v.retailer_id = r.retailer_id AND v.visit_date <= DATE '2026-05-22'),
             r.days_since_last_visit) AS days_since_visit,
    (SELECT COALESCE(SUM(CAST(round(w.rain * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = r.district AND w.date BETWEEN DATE '2026-05-22' - 6 AND DATE '2026-05-22') AS rain_tenths,
    (SELECT COALESCE(SUM(CAST(round(w.hum * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = r.district AND w.date BETWEEN DATE '2026-05-22' - 6 AND DATE '2026-05-22') AS hum_tenths,
    (SELECT COUNT(w.hum) FROM wl w
      WHERE w.district = r.district AND w.date BETWEEN DATE '2026-05-22' - 6 AND DATE '2026-05-22') AS hum_n,
    (SELECT COUNT(*) FROM pest_reports p
      WHERE p.district = r.district AND p.severity IN ('medium', 'high')
        AND datediff('day', p.report_date, DATE '2026-05-22') BETWEEN 0 AND 14) AS pest_pressure_14d,
    COALESCE((SELECT nd.ndvi FROM nd WHERE nd.district = r.district AND nd.week_start <= DATE '2026-05-22'
              ORDER BY nd.week_start DESC LIMIT 1), 0.3) AS ndvi
  FROM retailers r)
SELECT retailer_id, retailer_name, district, state, lat, lon, primary_crop, tier, avg_monthly_sales_inr,
       credit_score, days_since_visit, rain_tenths / 10.0 AS recent_rain_7d_mm,
       CASE WHEN hum_n = 0 THEN 0.0 ELSE
         (hum_tenths // hum_n + CASE WHEN 2 * (hum_tenths % hum_n) > hum_n THEN 1
                                     WHEN 2 * (hum_tenths % hum_n) < hum_n THEN 0
                                     ELSE (hum_tenths // hum_n) % 2 END) / 10.0 END AS recent_humidity_pct,
       pest_pressure_14d, ndvi, 5 AS month,
       CASE tier WHEN 'A' THEN 3 WHEN 'B' THEN 2 WHEN 'C' THEN 1 END AS tier_score,
       CASE WHEN primary_crop = 'chilli' THEN 1 ELSE 0 END AS crop_chilli,
       CASE WHEN primary_crop = 'maize' THEN 1 ELSE 0 END AS crop_maize,
       CASE WHEN primary_crop = 'cotton' THEN 1 ELSE 0 END AS crop_cotton
FROM a
