-- continues snapshot_parts.sql
SELECT clinic_key, modality_key,
       SUM(CASE WHEN date <= DATE '2025-06-15' THEN exams ELSE budget_exams END) AS outlook_exams,
       SUM(CASE WHEN date <= DATE '2025-06-15' THEN revenue ELSE budget_revenue END) AS outlook_revenue,
       SUM(budget_exams) AS budget_exams, SUM(budget_revenue) AS budget_revenue,
       SUM(exams_prior) AS exams_prior, SUM(revenue_prior) AS revenue_prior
FROM snap WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' GROUP BY clinic_key, modality_key
