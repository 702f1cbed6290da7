WITH exam_days AS (
  SELECT CAST(ce_start AS DATE) AS day, TRIM(UPPER(ce_site)) AS site, TRIM(UPPER(ex_type)) AS type, CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2025-06-15' GROUP BY 1, 2, 3),
revenue_days AS (
  SELECT CAST(ce_start AS DATE) AS day, TRIM(UPPER(ce_site)) AS site, TRIM(UPPER(ex_type)) AS type, CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS revenue
  FROM case_event JOIN account_transact ON ce_serial = at_source_key JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  GROUP BY 1, 2, 3),
fact AS (SELECT exam_days.*, revenue FROM exam_days LEFT JOIN revenue_days USING (day, site, type)),
lines AS (
  SELECT *, CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t
  FROM account_journal LEFT JOIN account_transact ON jo_at_serial = at_serial LEFT JOIN case_event ON ce_serial = at_source_key LEFT JOIN exams ON jo_ref_key = ex_serial)
SELECT CAST(date_trunc('month', jo_posted) AS DATE) AS posted_month, jo_account,
       CASE WHEN at_serial IS NULL THEN 'no_transaction' WHEN ce_serial IS NULL THEN 'no_case' WHEN ce_start IS NULL THEN 'no_start' WHEN ex_serial IS NULL THEN 'no_exam'
            WHEN d < DATE '2024-07-01' THEN 'earlier_year' WHEN d > DATE '2025-06-15' THEN 'future'
            WHEN s IS NULL OR t IS NULL OR s NOT IN (SELECT sl_key FROM clinics) OR t NOT IN (SELECT sl_key FROM modalities) THEN 'unknown_code'
            WHEN fact.day IS NULL THEN 'no_volume' ELSE 'reported' END AS status,
       COUNT(*) AS lines, CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS amount
FROM lines LEFT JOIN fact ON d = fact.day AND s = fact.site AND t = fact.type GROUP BY 1, 2, 3
