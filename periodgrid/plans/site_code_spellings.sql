SELECT ce_site AS ce_site_raw, TRIM(UPPER(ce_site)) AS code, COUNT(*) AS cases,
       COALESCE(TRIM(UPPER(ce_site)) IN (SELECT sl_key FROM clinics), FALSE) AS known
FROM case_event GROUP BY ce_site
