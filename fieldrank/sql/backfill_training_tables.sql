-- Training tables for every Friday from 2026-03-06 to 2026-05-22, each row tagged with its as_of.
WITH wl AS (
  SELECT district, date,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rain,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS hum
  FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
  WHERE rn = 1),
days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-01-06', DATE '2026-05-23', INTERVAL 1 DAY)),
sp AS (
  SELECT r.*, d.date FROM retailers r, days d
  WHERE EXISTS (SELECT 1 FROM wl WHERE wl.district = r.district AND wl.date = d.date)),
agg AS (
  SELECT sp.*,
    (SELECT datediff('day', max(v.visit_date), sp.date) FROM visits v
      WHERE v.retailer_id = sp.retailer_id AND v.visit_date <= sp.date) AS last_gap,
    (SELECT COALESCE(SUM(CAST(round(w.rain * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = sp.district AND w.date BETWEEN sp.date - 6 AND sp.date) AS rain_tenths,
    (SELECT COALESCE(SUM(CAST(round(w.hum * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = sp.district AND w.date BETWEEN sp.date - 6 AND sp.date) AS hum_tenths,
    (SELECT COUNT(w.hum) FROM wl w
      WHERE w.district = sp.district AND w.date BETWEEN sp.date - 6 AND sp.date) AS hum_n,
    (SELECT COUNT(*) FROM pest_reports p
      WHERE p.district = sp.district AND p.severity IN ('medium', 'high')
        AND datediff('day', p.report_date, sp.date) BETWEEN 0 AND 14) AS pest_pressure_14d,
    CASE WHEN EXISTS (SELECT 1 FROM visits v WHERE v.retailer_id = sp.retailer_id AND v.converted = 1
                        AND datediff('day', sp.date, v.visit_date) BETWEEN 1 AND 7) THEN 1 ELSE 0 END
      AS label_order_next_7d
  FROM sp),
tt AS (
SELECT date, retailer_id, district, tier, primary_crop, avg_monthly_sales_inr, credit_score,
       COALESCE(last_gap, days_since_last_visit) AS days_since_visit,
       rain_tenths / 10.0 AS recent_rain_7d_mm,
       CASE WHEN hum_n = 0 THEN 0.0 ELSE
         (hum_tenths // hum_n + CASE WHEN 2 * (hum_tenths % hum_n) > hum_n THEN 1
                                     WHEN 2 * (hum_tenths % hum_n) < hum_n THEN 0
                                     ELSE (hum_tenths // hum_n) % 2 END) / 10.0 END AS recent_humidity_pct,
       pest_pressure_14d, label_order_next_7d
FROM agg),
fridays AS (SELECT CAST(range AS DATE) AS as_of FROM range(DATE '2026-03-06', DATE '2026-05-23', INTERVAL 7 DAY))
SELECT f.as_of, tt.* FROM tt JOIN fridays f ON f.as_of BETWEEN tt.date AND tt.date + 59
