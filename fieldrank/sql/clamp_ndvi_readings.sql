-- Weekly readings with repeats collapsed and NDVI clamped to [0.1, 0.9].
SELECT DISTINCT district, week_start,
       CASE WHEN ndvi < 0.1 THEN 0.1 WHEN ndvi > 0.9 THEN 0.9 ELSE ndvi END AS ndvi
FROM ndvi
