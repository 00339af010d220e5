-- Retailers per (state, district) pair.
SELECT state, district, COUNT(*) AS retailers FROM retailers GROUP BY state, district
