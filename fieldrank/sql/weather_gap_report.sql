-- District-days in the training range without weather, with the retailers they affect.
WITH days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-24', DATE '2026-05-23', INTERVAL 1 DAY)),
rd AS (SELECT district, COUNT(*) AS retailers_affected FROM retailers GROUP BY district)
SELECT rd.district, d.date, rd.retailers_affected FROM rd, days d
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.district = rd.district AND w.date = d.date)
