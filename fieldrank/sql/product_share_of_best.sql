-- Each product's units relative to the retailer's best seller.
WITH t AS (SELECT retailer_id, product, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold
           FROM sell_out GROUP BY retailer_id, product),
b AS (SELECT retailer_id, max(units_sold) AS best FROM t GROUP BY retailer_id)
SELECT t.retailer_id, t.product, t.units_sold,
       least(1.0, t.units_sold / CAST(greatest(b.best, 1) AS DOUBLE)) AS share
FROM t JOIN b USING (retailer_id)
