-- Tier implied by monthly sales against the recorded tier.
SELECT retailer_id, avg_monthly_sales_inr, tier AS recorded_tier,
       CASE WHEN avg_monthly_sales_inr > 200000 THEN 'A' WHEN avg_monthly_sales_inr > 100000 THEN 'B' ELSE 'C' END AS sales_tier,
       tier IS DISTINCT FROM (CASE WHEN avg_monthly_sales_inr > 200000 THEN 'A'
                                   WHEN avg_monthly_sales_inr > 100000 THEN 'B' ELSE 'C' END) AS mismatch
FROM retailers WHERE avg_monthly_sales_inr IS NOT NULL
