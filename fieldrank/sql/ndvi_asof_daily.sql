-- Latest weekly reading at or before each day per retailer district; 0.3 when null or absent.
WITH days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-24', DATE '2026-05-23', INTERVAL 1 DAY)),
nd AS (SELECT DISTINCT week_start, district, CASE WHEN isnan(ndvi) THEN NULL ELSE ndvi END AS ndvi FROM ndvi),
g AS (SELECT d.district, days.date FROM (SELECT DISTINCT district FROM retailers) d, days),
w AS (SELECT g.district, g.date,
        (SELECT max(nd.week_start) FROM nd WHERE nd.district = g.district AND nd.week_start <= g.date) AS week_start
      FROM g)
SELECT w.district, w.date, w.week_start,
       COALESCE((SELECT nd.ndvi FROM nd WHERE nd.district = w.district AND nd.week_start = w.week_start), 0.3) AS ndvi
FROM w
