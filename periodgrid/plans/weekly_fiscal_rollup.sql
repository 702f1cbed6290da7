-- continues snapshot_parts.sql
SELECT financial_year, financial_week, clinic_key, MIN(date) AS week_start, COUNT(DISTINCT date) AS days, SUM(budget_exams) AS budget_exams, SUM(budget_revenue) AS budget_revenue, SUM(exams) AS exams, SUM(revenue) AS revenue, SUM(exams_prior) AS exams_prior, SUM(revenue_prior) AS revenue_prior
FROM snap GROUP BY financial_year, financial_week, clinic_key
