-- Latest-received readings per district-day with humidity and temperature clamped.
WITH wl AS (
  SELECT district, date, rainfall_mm AS rain0, temp_c AS temp0, humidity_pct AS hum0
  FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
  WHERE rn = 1),
clean AS (
  SELECT district, date,
         CASE WHEN isnan(rain0) THEN NULL ELSE rain0 END AS rainfall_mm,
         CASE WHEN isnan(temp0) THEN NULL ELSE temp0 END AS temp_c,
         CASE WHEN isnan(hum0) THEN NULL ELSE hum0 END AS humidity_pct
  FROM wl)
SELECT district, date, rainfall_mm,
       CASE WHEN temp_c < 22 THEN 22.0 WHEN temp_c > 44 THEN 44.0 ELSE temp_c END AS temp_c,
       CASE WHEN humidity_pct < 30 THEN 30.0 WHEN humidity_pct > 95 THEN 95.0 ELSE humidity_pct END AS humidity_pct
FROM clean
