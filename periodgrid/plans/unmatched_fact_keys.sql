-- continues snapshot_parts.sql
SELECT 'current_year' AS extract, d AS date, s AS clinic_key, t AS modality_key, exams, revenue FROM cur
WHERE s IS NULL OR t IS NULL OR s NOT IN (SELECT sl_key FROM clinics) OR t NOT IN (SELECT sl_key FROM modalities)
UNION ALL
SELECT 'prior_year', date, clinic_key, modality_key, exams_prior, revenue_prior FROM aligned
WHERE clinic_key IS NULL OR modality_key IS NULL OR clinic_key NOT IN (SELECT sl_key FROM clinics)
   OR modality_key NOT IN (SELECT sl_key FROM modalities)
