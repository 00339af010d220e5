-- Catalogue products of each retailer's crop with their position in the list.
SELECT r.retailer_id, c.crop, c.pest, c.products[i] AS product, CAST(i AS INTEGER) AS product_rank
FROM retailers r
JOIN crop_catalog c ON c.crop = r.primary_crop
JOIN range(1, 100) t(i) ON i <= len(c.products)
