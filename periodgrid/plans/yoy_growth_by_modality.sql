-- continues snapshot_parts.sql
,
g AS (
  SELECT modality_key, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
         SUM(exams) AS exams, SUM(exams_prior) AS exams_prior, SUM(revenue) AS revenue, SUM(revenue_prior) AS revenue_prior
  FROM snap WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-06-15' GROUP BY 1, 2, 3)
SELECT *, CASE WHEN exams_prior = 0 THEN NULL ELSE (exams - exams_prior) / exams_prior END AS exams_growth,
       CASE WHEN revenue_prior = 0 THEN NULL ELSE (revenue - revenue_prior) / revenue_prior END AS revenue_growth
FROM g
