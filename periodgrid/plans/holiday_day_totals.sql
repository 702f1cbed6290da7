-- continues snapshot_parts.sql
SELECT date, public_holiday, COUNT(DISTINCT clinic_key) AS clinics, SUM(budget_exams) AS budget_exams, SUM(budget_revenue) AS budget_revenue, SUM(exams) AS exams, SUM(revenue) AS revenue, SUM(exams_prior) AS exams_prior, SUM(revenue_prior) AS revenue_prior
FROM snap WHERE public_holiday IS NOT NULL GROUP BY date, public_holiday
