-- The latest-received reading per district and day, NaN as null.
SELECT date, district,
       CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
       CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
       CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
       received_at
FROM (SELECT *, row_number() OVER (PARTITION BY district, date ORDER BY received_at DESC) AS rn FROM weather)
WHERE rn = 1
