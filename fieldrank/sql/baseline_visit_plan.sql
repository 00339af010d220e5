-- Top ten retailers by the rule-based stand-in score, ties to the lower id, with reasons.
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
LEFT JOIN nv ON nv.district = r.district),
s AS (SELECT *, (COALESCE(credit_score, 0) + COALESCE(90 * tier_score, 0) + CASE WHEN days_since_visit IS NULL THEN 0 ELSE 3 * least(days_since_visit, 60) END
    + CASE WHEN pest_pressure_14d IS NULL THEN 0 ELSE 60 * least(pest_pressure_14d, 3) END + CASE WHEN ndvi < 0.3 THEN 80 ELSE 0 END) / 10.0 AS priority_score, list_filter([
    CASE WHEN days_since_visit >= 30 THEN {'code': 'overdue', 'severity': 'warn', 'label': CAST(days_since_visit AS VARCHAR) || 'd since visit'} END,
    CASE WHEN pest_pressure_14d >= 2 THEN {'code': 'pest_high', 'severity': 'danger', 'label': 'high pest activity'}
         WHEN pest_pressure_14d >= 1 THEN {'code': 'pest', 'severity': 'warn', 'label': 'pest activity'} END,
    CASE WHEN recent_rain_7d_mm >= 25 THEN {'code': 'rain', 'severity': 'info', 'label': format('{:.0f}', recent_rain_7d_mm) || 'mm rain (7d)'} END,
    CASE WHEN tier = 'A' THEN {'code': 'tier_a', 'severity': 'info', 'label': 'Tier A account'} END,
    CASE WHEN avg_monthly_sales_inr >= 200000 THEN {'code': 'high_value', 'severity': 'info', 'label': '₹' || format('{:.0f}', CAST(avg_monthly_sales_inr AS DOUBLE) / 1000) || 'k/mo'} END,
    CASE WHEN ndvi < 0.3 THEN {'code': 'crop_stress', 'severity': 'danger', 'label': 'crop stress (NDVI ' || format('{:.2f}', ndvi) || ')'} END,
    CASE WHEN month BETWEEN 6 AND 10 THEN {'code': 'season', 'severity': 'info', 'label': 'peak kharif season'} END
  ], lambda x: x IS NOT NULL) AS r FROM tf),
ranked AS (SELECT *, row_number() OVER (ORDER BY priority_score DESC, retailer_id) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, retailer_id, district, priority_score,
       CASE WHEN len(r) > 0 THEN r ELSE [{'code': 'routine', 'severity': 'info', 'label': 'Routine check-in'}] END AS reasons
FROM ranked WHERE rank <= 10
