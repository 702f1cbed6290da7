-- continues snapshot_parts.sql
SELECT clinic_key, modality_key,
       SUM(CASE WHEN MTD = 1 THEN budget_exams ELSE 0.0 END) AS mtd_budget_exams,
       SUM(CASE WHEN MTD = 1 THEN exams ELSE 0.0 END) AS mtd_exams,
       SUM(CASE WHEN MTD = 1 THEN exams_prior ELSE 0.0 END) AS mtd_exams_prior,
       SUM(CASE WHEN MTD = 1 THEN budget_revenue ELSE 0.0 END) AS mtd_budget_revenue,
       SUM(CASE WHEN MTD = 1 THEN revenue ELSE 0.0 END) AS mtd_revenue,
       SUM(CASE WHEN MTD = 1 THEN revenue_prior ELSE 0.0 END) AS mtd_revenue_prior,
       SUM(CASE WHEN FYTD = 1 THEN budget_exams ELSE 0.0 END) AS fytd_budget_exams,
       SUM(CASE WHEN FYTD = 1 THEN exams ELSE 0.0 END) AS fytd_exams,
       SUM(CASE WHEN FYTD = 1 THEN exams_prior ELSE 0.0 END) AS fytd_exams_prior,
       SUM(CASE WHEN FYTD = 1 THEN budget_revenue ELSE 0.0 END) AS fytd_budget_revenue,
       SUM(CASE WHEN FYTD = 1 THEN revenue ELSE 0.0 END) AS fytd_revenue,
       SUM(CASE WHEN FYTD = 1 THEN revenue_prior ELSE 0.0 END) AS fytd_revenue_prior
FROM snap GROUP BY clinic_key, modality_key
