-- Sell-out lines whose month parses, with the month normalised.
WITH p AS (SELECT *, CASE
      WHEN regexp_full_match(month, '\d{4}-\d{1,2}') THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1)
      WHEN regexp_full_match(month, '\d{2}/\d{4}') THEN make_date(CAST(split_part(month, '/', 2) AS INT), CAST(split_part(month, '/', 1) AS INT), 1)
      WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1)
    END AS month_start FROM sell_out)
SELECT strftime(month_start, '%Y-%m') AS month, month_start, retailer_id, product, units_sold, received_at
FROM p WHERE month_start IS NOT NULL
