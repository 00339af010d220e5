-- Headline counts of the unscoped plan with ten suggested visits.
WITH wl AS (
  SELECT district, date,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rain,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS hum
  FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
  WHERE rn = 1),
wx AS (
  SELECT district,
         COALESCE(SUM(CAST(round(rain * 10) AS BIGINT)), 0) / 10.0 AS recent_rain_7d_mm,
         CAST(SUM(CAST(round(hum * 100000000) AS BIGINT)) AS DOUBLE) / (CAST(COUNT(hum) AS DOUBLE) * 100000000) AS recent_humidity_pct
  FROM wl WHERE date >= DATE '2026-05-15' GROUP BY district),
pp AS (
  SELECT district, COUNT(*) AS n FROM pest_reports
  WHERE severity IN ('medium', 'high') AND report_date >= DATE '2026-05-08' GROUP BY district),
nv AS (
  SELECT district, arg_max(ndvi, week_start) AS ndvi FROM ndvi
  WHERE ndvi IS NOT NULL AND NOT isnan(ndvi) GROUP BY district),
tf AS (
SELECT r.retailer_id, r.retailer_name, r.district, r.state, r.lat, r.lon, r.primary_crop, r.tier,
       r.avg_monthly_sales_inr, r.credit_score, r.days_since_last_visit AS days_since_visit,
       wx.recent_rain_7d_mm, wx.recent_humidity_pct, COALESCE(pp.n, 0) AS pest_pressure_14d,
       COALESCE(nv.ndvi, 0.3) AS ndvi, 5 AS month,
       CASE r.tier WHEN 'A' THEN 3 WHEN 'B' THEN 2 WHEN 'C' THEN 1 END AS tier_score,
       CASE WHEN r.primary_crop = 'chilli' THEN 1 ELSE 0 END AS crop_chilli,
       CASE WHEN r.primary_crop = 'maize' THEN 1 ELSE 0 END AS crop_maize,
       CASE WHEN r.primary_crop = 'cotton' THEN 1 ELSE 0 END AS crop_cotton
FROM retailers r
LEFT JOIN wx ON wx.district = r.district
LEFT JOIN pp ON pp.district = r.district
LEFT JOIN nv ON nv.district = r.district)
SELECT COUNT(*) AS retailers_in_scope, CAST(10 AS INTEGER) AS suggested_visits,
       COUNT(*) FILTER (WHERE pest_pressure_14d >= 2) AS high_pest_retailers,
       COUNT(*) FILTER (WHERE days_since_visit >= 30) AS overdue_retailers
FROM tf
