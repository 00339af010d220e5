-- Units per retailer and month over all products; unreadable months left out.
WITH p AS (
  SELECT retailer_id, units_sold,
    CASE
      WHEN regexp_full_match(month, '\d{4}-\d{1,2}') THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1)
      WHEN regexp_full_match(month, '\d{2}/\d{4}') THEN make_date(CAST(split_part(month, '/', 2) AS INT), CAST(split_part(month, '/', 1) AS INT), 1)
      WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1)
    END AS month_start
  FROM sell_out)
SELECT retailer_id, month_start, strftime(month_start, '%Y-%m') AS month,
       CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold
FROM p WHERE month_start IS NOT NULL GROUP BY retailer_id, month_start
