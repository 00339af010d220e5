-- Rain total and mean humidity per district over readings dated on or after as_of - 7.
WITH wl AS (
  SELECT district, date,
         CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rain,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS hum
  FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
  WHERE rn = 1)
SELECT district, COALESCE(SUM(CAST(round(rain * 10) AS BIGINT)), 0) / 10.0 AS recent_rain_7d_mm,
       CAST(SUM(CAST(round(hum * 100000000) AS BIGINT)) AS DOUBLE) / (CAST(COUNT(hum) AS DOUBLE) * 100000000) AS recent_humidity_pct, COUNT(*) AS n_readings
FROM wl WHERE date >= DATE '2026-05-15' GROUP BY district
