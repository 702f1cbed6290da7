-- continues snapshot_parts.sql
,
r AS (
  SELECT 'columns' AS rule, CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'date_not_null', COUNT(*) FILTER (WHERE date IS NULL) FROM snap
  UNION ALL SELECT 'clinic_key_len', COUNT(*) FILTER (WHERE length(clinic_key) > 10) FROM snap
  UNION ALL SELECT 'modality_key_len', COUNT(*) FILTER (WHERE length(modality_key) > 10) FROM snap
  UNION ALL SELECT 'day_name_len', COUNT(*) FILTER (WHERE length(day_name) > 10) FROM snap
  UNION ALL SELECT 'month_name_len', COUNT(*) FILTER (WHERE length(month_name) > 10) FROM snap
  UNION ALL SELECT 'financial_year_len', COUNT(*) FILTER (WHERE length(financial_year) > 50) FROM snap
  UNION ALL SELECT 'public_holiday_len', COUNT(*) FILTER (WHERE length(public_holiday) > 50) FROM snap
  UNION ALL SELECT 'clinic_len', COUNT(*) FILTER (WHERE length(clinic) > 100) FROM snap
  UNION ALL SELECT 'clinic_description_len', COUNT(*) FILTER (WHERE length(clinic_description) > 100) FROM snap
  UNION ALL SELECT 'modality_len', COUNT(*) FILTER (WHERE length(modality) > 100) FROM snap
  UNION ALL SELECT 'modality_description_len', COUNT(*) FILTER (WHERE length(modality_description) > 100) FROM snap)
SELECT rule, violations, violations = 0 AS passed FROM r
