-- continues snapshot_parts.sql
,
src AS (
  SELECT 'exams' AS measure, COALESCE(SUM(CAST(exams AS DOUBLE)), 0.0) AS source_total FROM cur
  UNION ALL SELECT 'revenue', COALESCE(SUM(CAST(revenue AS DOUBLE)), 0.0) FROM cur
  UNION ALL SELECT 'exams_prior', COALESCE(SUM(CAST(exams_prior AS DOUBLE)), 0.0) FROM aligned
  UNION ALL SELECT 'revenue_prior', COALESCE(SUM(CAST(revenue_prior AS DOUBLE)), 0.0) FROM aligned
  UNION ALL SELECT 'budget_exams', COALESCE(SUM(CASE WHEN budget_exams_amount IS NULL OR isnan(budget_exams_amount) THEN 0.0 ELSE budget_exams_amount END), 0.0) FROM budget
  UNION ALL SELECT 'budget_revenue', COALESCE(SUM(CASE WHEN budget_revenue_amount IS NULL OR isnan(budget_revenue_amount) THEN 0.0 ELSE budget_revenue_amount END), 0.0) FROM budget),
tot AS (
  SELECT 'exams' AS measure, SUM(exams) AS snapshot_total FROM snap
  UNION ALL SELECT 'revenue', SUM(revenue) FROM snap
  UNION ALL SELECT 'exams_prior', SUM(exams_prior) FROM snap
  UNION ALL SELECT 'revenue_prior', SUM(revenue_prior) FROM snap
  UNION ALL SELECT 'budget_exams', SUM(budget_exams) FROM snap
  UNION ALL SELECT 'budget_revenue', SUM(budget_revenue) FROM snap)
SELECT src.measure, source_total, COALESCE(snapshot_total, 0.0) AS snapshot_total,
       COALESCE(snapshot_total, 0.0) - source_total AS difference
FROM src JOIN tot ON src.measure = tot.measure
