-- continues snapshot_parts.sql
SELECT * FROM snap
WHERE date BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND modality_key = 'US'
  AND clinic_key = (SELECT MIN(sl_key) FROM clinics)
