-- continues snapshot_parts.sql
,
r AS (
  SELECT b.*, CASE WHEN b.date IS NULL OR b.date NOT IN (SELECT date FROM spine) THEN 'date'
                   WHEN b.clinic IS NULL OR b.clinic NOT IN (SELECT clinic_short FROM clinics) THEN 'clinic'
                   WHEN b.modality IS NULL OR b.modality NOT IN (SELECT modality_short FROM modalities) THEN 'modality'
              END AS reason
  FROM budget b)
SELECT date, clinic, modality, budget_exams_amount AS budget_exams, budget_revenue_amount AS budget_revenue, reason
FROM r WHERE reason IS NOT NULL
