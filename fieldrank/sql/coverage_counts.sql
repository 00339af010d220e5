-- Retailer rows and distinct districts.
SELECT COUNT(*) AS retailers, COUNT(DISTINCT district) AS districts FROM retailers
