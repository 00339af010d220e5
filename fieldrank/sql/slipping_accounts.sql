-- Units of February to April 2026 against November to January, compared with the district's median change.
WITH lines AS (
  SELECT retailer_id, units_sold,
    CASE
      WHEN regexp_full_match(month, '\d{4}-\d{1,2}') THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1)
      WHEN regexp_full_match(month, '\d{2}/\d{4}') THEN make_date(CAST(split_part(month, '/', 2) AS INT), CAST(split_part(month, '/', 1) AS INT), 1)
      WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN make_date(CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), 1)
    END AS m
  FROM sell_out),
units AS (
  SELECT retailer_id, district,
    (SELECT coalesce(sum(units_sold), 0) FROM lines l WHERE l.retailer_id = r.retailer_id AND m BETWEEN DATE '2025-11-01' AND DATE '2026-01-01')::bigint AS earlier_units,
    (SELECT coalesce(sum(units_sold), 0) FROM lines l WHERE l.retailer_id = r.retailer_id AND m BETWEEN DATE '2026-02-01' AND DATE '2026-04-01')::bigint AS recent_units
  FROM retailers r),
changes AS (SELECT *, recent_units / earlier_units AS change FROM units WHERE earlier_units > 0),
sorted AS (SELECT district, list(change ORDER BY change) AS c FROM changes GROUP BY district),
medians AS (SELECT district, (c[(len(c) + 1) // 2] + c[len(c) // 2 + 1]) / 2 AS district_change FROM sorted)
SELECT retailer_id, district, earlier_units, recent_units, change, district_change,
  CASE WHEN district_change > 0 THEN change / district_change END AS relative_change
FROM changes JOIN medians USING (district)
