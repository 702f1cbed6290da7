-- continues snapshot_parts.sql
SELECT clinic_key, modality_key, COUNT(DISTINCT date) AS days, SUM(budget_exams) AS missed_budget_exams,
       SUM(budget_revenue) AS missed_budget_revenue
FROM snap WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-06-15' AND budget_exams > 0 AND exams = 0
GROUP BY clinic_key, modality_key
