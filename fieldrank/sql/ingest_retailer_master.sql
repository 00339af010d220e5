-- Master rows whose retailer_id is present and unique.
SELECT * FROM retailers
WHERE retailer_id IN (SELECT retailer_id FROM retailers WHERE retailer_id IS NOT NULL
                      GROUP BY retailer_id HAVING COUNT(*) = 1)
