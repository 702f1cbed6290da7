-- continues snapshot_parts.sql
,
g AS (
  SELECT clinic_key, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
         SUM(budget_exams) AS budget_exams, SUM(exams) AS exams, SUM(budget_revenue) AS budget_revenue, SUM(revenue) AS revenue
  FROM snap WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' GROUP BY 1, 2, 3)
SELECT *, revenue - budget_revenue AS variance,
       CASE WHEN budget_revenue = 0 THEN NULL ELSE (revenue - budget_revenue) / budget_revenue END AS variance_pct
FROM g
