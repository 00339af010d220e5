-- Retailer-days in the training range whose district has any weather row that day.
WITH days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-03-24', DATE '2026-05-23', INTERVAL 1 DAY))
SELECT r.retailer_id, r.district, d.date FROM retailers r, days d
WHERE EXISTS (SELECT 1 FROM weather w WHERE w.district = r.district AND w.date = d.date)
