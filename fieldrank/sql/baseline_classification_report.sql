-- Precision, recall and F1 per class of the stand-in probability at 0.5 over all training rows.
WITH wl AS (
  SELECT district, date,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rain,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS hum
  FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
  WHERE rn = 1),
days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-24', DATE '2026-05-23', INTERVAL 1 DAY)),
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
nd AS (SELECT DISTINCT week_start, district, CASE WHEN isnan(ndvi) THEN NULL ELSE ndvi END AS ndvi FROM ndvi),
tr AS (
SELECT tt.retailer_id, tt.date, tt.avg_monthly_sales_inr, tt.credit_score, tt.days_since_visit,
       tt.recent_rain_7d_mm, tt.recent_humidity_pct, tt.pest_pressure_14d,
       COALESCE((SELECT nd.ndvi FROM nd WHERE nd.district = tt.district AND nd.week_start <= tt.date
                 ORDER BY nd.week_start DESC LIMIT 1), 0.3) AS ndvi,
       month(tt.date) AS month,
       CASE tt.tier WHEN 'A' THEN 3 WHEN 'B' THEN 2 WHEN 'C' THEN 1 END AS tier_score,
       CASE WHEN tt.primary_crop = 'chilli' THEN 1 ELSE 0 END AS crop_chilli,
       CASE WHEN tt.primary_crop = 'maize' THEN 1 ELSE 0 END AS crop_maize,
       CASE WHEN tt.primary_crop = 'cotton' THEN 1 ELSE 0 END AS crop_cotton,
       tt.label_order_next_7d
FROM tt),
sc AS (SELECT label_order_next_7d AS y, (COALESCE(credit_score, 0) + COALESCE(90 * tier_score, 0) + CASE WHEN days_since_visit IS NULL THEN 0 ELSE 3 * least(days_since_visit, 60) END
    + CASE WHEN pest_pressure_14d IS NULL THEN 0 ELSE 60 * least(pest_pressure_14d, 3) END + CASE WHEN ndvi < 0.3 THEN 80 ELSE 0 END) / 1000.0 AS p FROM tr),
cm AS (SELECT COUNT(*) FILTER (WHERE y = 1 AND p > 0.5) AS tp, COUNT(*) FILTER (WHERE y = 0 AND p > 0.5) AS fp,
              COUNT(*) FILTER (WHERE y = 1 AND NOT p > 0.5) AS fn, COUNT(*) FILTER (WHERE y = 0 AND NOT p > 0.5) AS tn FROM sc),
m AS (SELECT *,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / CAST(tp + fp AS DOUBLE) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / CAST(tp + fn AS DOUBLE) END AS r1,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / CAST(tn + fn AS DOUBLE) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / CAST(tn + fp AS DOUBLE) END AS r0,
        tp + fn AS s1, tn + fp AS s0 FROM cm),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
               CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
               s0 + s1 AS n FROM m),
rows AS (
  SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
  UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
  UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / CAST(n AS DOUBLE) END, n FROM f
  UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
  UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
                   CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
                   CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f)
SELECT label, round_even(precision, 3) AS precision, round_even(recall, 3) AS recall, round_even(f1, 3) AS f1,
       CAST(support AS BIGINT) AS support FROM rows
