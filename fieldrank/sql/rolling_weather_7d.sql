-- Trailing seven-day rain sum and mean humidity for each district-day with a reading.
WITH wl AS (
  SELECT district, date,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rain,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS hum
  FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
  WHERE rn = 1),
agg AS (
  SELECT d.district, d.date,
    (SELECT COALESCE(SUM(CAST(round(w.rain * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = d.district AND w.date BETWEEN d.date - 6 AND d.date) AS rain_tenths,
    (SELECT COALESCE(SUM(CAST(round(w.hum * 10) AS BIGINT)), 0) FROM wl w
      WHERE w.district = d.district AND w.date BETWEEN d.date - 6 AND d.date) AS hum_tenths,
    (SELECT COUNT(w.hum) FROM wl w
      WHERE w.district = d.district AND w.date BETWEEN d.date - 6 AND d.date) AS hum_n,
    (SELECT COUNT(*) FROM wl w
      WHERE w.district = d.district AND w.date BETWEEN d.date - 6 AND d.date) AS n_days
  FROM wl d)
SELECT district, date, rain_tenths / 10.0 AS rain_7d_mm,
       CASE WHEN hum_n = 0 THEN 0.0 ELSE
         (hum_tenths // hum_n + CASE WHEN 2 * (hum_tenths % hum_n) > hum_n THEN 1
                                     WHEN 2 * (hum_tenths % hum_n) < hum_n THEN 0
                                     ELSE (hum_tenths // hum_n) % 2 END) / 10.0 END AS humidity_7d_pct,
       n_days
FROM agg
