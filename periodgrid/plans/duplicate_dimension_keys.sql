WITH hol AS (SELECT CASE WHEN regexp_full_match(date_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN TRY_CAST(substr(date_value, 1, 10) AS DATE) END AS hd FROM public_holidays)
SELECT 'fiscal_dates' AS table_name, 'date_value' AS key_name, strftime(date_value, '%Y-%m-%d') AS key_value, COUNT(*) AS occurrences
FROM fiscal_dates GROUP BY date_value HAVING COUNT(*) >= 2
UNION ALL SELECT 'clinics', 'sl_key', COALESCE(sl_key, ''), COUNT(*) FROM clinics GROUP BY sl_key HAVING COUNT(*) >= 2
UNION ALL SELECT 'clinics', 'clinic_short', COALESCE(clinic_short, ''), COUNT(*) FROM clinics GROUP BY clinic_short HAVING COUNT(*) >= 2
UNION ALL SELECT 'modalities', 'sl_key', COALESCE(sl_key, ''), COUNT(*) FROM modalities GROUP BY sl_key HAVING COUNT(*) >= 2
UNION ALL SELECT 'modalities', 'modality_short', COALESCE(modality_short, ''), COUNT(*) FROM modalities GROUP BY modality_short HAVING COUNT(*) >= 2
UNION ALL SELECT 'budget', 'date+clinic+modality',
  COALESCE(strftime(date, '%Y-%m-%d'), '') || '|' || COALESCE(clinic, '') || '|' || COALESCE(modality, ''), COUNT(*)
  FROM budget GROUP BY date, clinic, modality HAVING COUNT(*) >= 2
UNION ALL SELECT 'public_holidays', 'holiday_date', strftime(hd, '%Y-%m-%d'), COUNT(*)
  FROM hol WHERE hd IS NOT NULL GROUP BY hd HAVING COUNT(*) >= 2
