-- Every retailer is compared with every recent severe report on its crop in its district.
WITH open AS (
  SELECT r.retailer_id, r.primary_crop, p.report_date
  FROM retailers r JOIN pest_reports p ON p.district = r.district AND p.crop = r.primary_crop
  WHERE p.severity IN ('medium', 'high') AND p.report_date BETWEEN DATE '2026-05-08' AND DATE '2026-05-22'
    AND NOT EXISTS (SELECT 1 FROM visits v WHERE v.retailer_id = r.retailer_id AND v.visit_date BETWEEN p.report_date AND DATE '2026-05-22')),
current AS (
  SELECT retailer_id, max(rep_id) AS rep_id FROM rep_assignments a
  WHERE assigned_from = (SELECT max(assigned_from) FROM rep_assignments b WHERE b.retailer_id = a.retailer_id AND b.assigned_from <= DATE '2026-05-22')
  GROUP BY retailer_id),
shops AS (SELECT retailer_id, primary_crop, count(*) AS open_reports, min(report_date) AS waiting_since FROM open GROUP BY ALL)
SELECT s.retailer_id, c.rep_id, s.primary_crop, s.open_reports, s.waiting_since, k.pest, k.products
FROM shops s LEFT JOIN current c USING (retailer_id) LEFT JOIN crop_catalog k ON k.crop = s.primary_crop
