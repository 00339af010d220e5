-- Units per retailer and product over all lines.
SELECT retailer_id, product, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold
FROM sell_out GROUP BY retailer_id, product
