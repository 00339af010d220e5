-- Each retailer's three best-selling products, ties to the smaller product name.
WITH t AS (SELECT retailer_id, product, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold
           FROM sell_out GROUP BY retailer_id, product),
b AS (SELECT retailer_id, max(units_sold) AS best FROM t GROUP BY retailer_id),
s AS (SELECT t.retailer_id, t.product, t.units_sold,
             least(1.0, t.units_sold / CAST(greatest(b.best, 1) AS DOUBLE)) AS share,
             (SELECT COUNT(*) FROM t t2 WHERE t2.retailer_id = t.retailer_id
                AND (t2.units_sold > t.units_sold OR (t2.units_sold = t.units_sold AND t2.product < t.product))) + 1 AS rank
      FROM t JOIN b USING (retailer_id))
SELECT retailer_id, CAST(rank AS INTEGER) AS rank, product, units_sold, share FROM s WHERE rank <= 3
