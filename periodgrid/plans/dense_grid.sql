-- continues snapshot_parts.sql
SELECT date, COALESCE(year, 0) AS year, COALESCE(month, 0) AS month, COALESCE(day, 0) AS day, day_name, month_name,
       COALESCE(week_number, 0) AS week_number, financial_year, COALESCE(financial_week, 0) AS financial_week,
       clinic_key, clinic, clinic_description, modality_key, modality, modality_description
FROM grid
