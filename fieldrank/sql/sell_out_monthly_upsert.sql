-- Final monthly sell-out per retailer, product and month after all lines have arrived.
WITH p AS (SELECT *, CASE
      WHEN regexp_full_match(month, '\d{4}-\d{1,2}') THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1)
      WHEN regexp_full_match(month, '\d{2}/\d{4}') THEN make_date(CAST(split_part(month, '/', 2) AS INT), CAST(split_part(month, '/', 1) AS INT), 1)
      WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1)
    END AS month_start FROM sell_out)
SELECT retailer_id, product, month_start, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold,
       COUNT(*) AS lines, max(received_at) AS last_received_at
FROM p WHERE month_start IS NOT NULL GROUP BY retailer_id, product, month_start
