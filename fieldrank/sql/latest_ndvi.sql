-- Latest non-null vegetation reading per district.
SELECT district, max(week_start) AS week_start, arg_max(ndvi, week_start) AS ndvi
FROM ndvi WHERE ndvi IS NOT NULL AND NOT isnan(ndvi) GROUP BY district
