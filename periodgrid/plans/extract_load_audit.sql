-- continues snapshot_parts.sql
,
unknown_cur AS (
  SELECT COUNT(*) AS n FROM cur
  WHERE s IS NULL OR t IS NULL OR s NOT IN (SELECT sl_key FROM clinics) OR t NOT IN (SELECT sl_key FROM modalities)),
unknown_pri AS (
  SELECT COUNT(*) AS n FROM aligned
  WHERE clinic_key IS NULL OR modality_key IS NULL OR clinic_key NOT IN (SELECT sl_key FROM clinics)
     OR modality_key NOT IN (SELECT sl_key FROM modalities)),
a AS (
  SELECT 'dates' AS extract, (SELECT COUNT(*) FROM fiscal_dates) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT date_value FROM fiscal_dates)) AS keys, 0 AS lost_rows
  UNION ALL SELECT 'public_holidays', (SELECT COUNT(*) FROM hol), (SELECT COUNT(*) FROM (SELECT DISTINCT hd FROM hol)), 0
  UNION ALL SELECT 'budget', (SELECT COUNT(*) FROM budget),
         (SELECT COUNT(*) FROM (SELECT DISTINCT date, clinic, modality FROM budget)), 0
  UNION ALL SELECT 'clinics', (SELECT COUNT(*) FROM clinics), (SELECT COUNT(*) FROM (SELECT DISTINCT sl_key FROM clinics)), 0
  UNION ALL SELECT 'modality', (SELECT COUNT(*) FROM modalities), (SELECT COUNT(*) FROM (SELECT DISTINCT sl_key FROM modalities)), 0
  UNION ALL SELECT 'current_year', (SELECT COUNT(*) FROM cur), (SELECT COUNT(*) FROM (SELECT DISTINCT d, s, t FROM cur)),
         (SELECT n FROM unknown_cur)
  UNION ALL SELECT 'prior_year', (SELECT COUNT(*) FROM aligned),
         (SELECT COUNT(*) FROM (SELECT DISTINCT date, clinic_key, modality_key FROM aligned)), (SELECT n FROM unknown_pri))
SELECT extract, rows, rows = 0 AS is_empty, rows - keys AS duplicate_keys, CAST(lost_rows AS BIGINT) AS lost_rows FROM a
