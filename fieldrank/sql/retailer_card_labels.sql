-- Display strings of each retailer's card for the plan of 2026-05-22.
SELECT retailer_id, retailer_name AS title, district || ', ' || state AS place,
       list_aggregate(list_transform(string_split(primary_crop, ' '),
              lambda x: upper(x[1]) || lower(x[2:])), 'string_agg', ' ') AS crop_label,
       'Tier ' || tier AS tier_label,
       '₹' || format('{:,}', avg_monthly_sales_inr) || '/mo' AS sales_label,
       CAST(credit_score AS VARCHAR) || '/100' AS credit_label,
       'Friday, 22 May 2026' AS date_label
FROM retailers
