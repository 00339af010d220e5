-- One vegetation reading per district and week, NaN as null.
SELECT DISTINCT week_start, district, CASE WHEN isnan(ndvi) THEN NULL ELSE ndvi END AS ndvi FROM ndvi
