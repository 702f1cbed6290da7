WITH runs AS (SELECT DATE '2025-06-15' - CAST(7 * i AS INT) AS r FROM range(50) t(i)),
v AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, ce_created AS seen, cx_quantity AS exams, NULL AS revenue
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  UNION ALL
  SELECT CAST(ce_start AS DATE), TRIM(UPPER(ce_site)), GREATEST(ce_created, jo_posted), NULL, jo_amount
  FROM case_event JOIN account_transact ON ce_serial = at_source_key JOIN account_journal ON jo_at_serial = at_serial
       JOIN exams ON jo_ref_key = ex_serial),
reported AS (
  SELECT r, s, SUM(exams) AS exams, SUM(revenue) AS revenue,
         SUM(CASE WHEN d <= r - 7 THEN exams END) AS old_exams, SUM(CASE WHEN d <= r - 7 THEN revenue END) AS old_revenue
  FROM runs JOIN v ON d BETWEEN DATE '2024-07-01' AND r AND seen < r + 1 GROUP BY r, s)
SELECT runs.r AS run_date, sl_key AS clinic_key, CAST(COALESCE(n.exams, 0) AS BIGINT) AS exams,
       CAST(COALESCE(n.revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(CASE WHEN runs.r = DATE '2024-07-07' THEN 0 ELSE COALESCE(n.old_exams, 0) - COALESCE(b.exams, 0) END AS BIGINT) AS exams_restated,
       CAST(CASE WHEN runs.r = DATE '2024-07-07' THEN 0 ELSE COALESCE(n.old_revenue, 0) - COALESCE(b.revenue, 0) END AS DECIMAL(28, 2)) AS revenue_restated
FROM runs CROSS JOIN clinics LEFT JOIN reported n ON n.r = runs.r AND n.s = sl_key
     LEFT JOIN reported b ON b.r = runs.r - 7 AND b.s = sl_key
