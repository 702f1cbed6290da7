WITH vol AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) > DATE '2024-06-01'
  GROUP BY 1, 2, 3),
rev AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS revenue
  FROM case_event JOIN account_transact ON ce_serial = at_source_key
       JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  WHERE CAST(ce_start AS DATE) > DATE '2024-06-01'
  GROUP BY 1, 2, 3),
rawv AS (
  SELECT CAST(ce_start AS DATE) AS d, ce_site AS rs, ex_type AS rt, CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) > DATE '2024-06-01' GROUP BY 1, 2, 3),
rawr AS (
  SELECT CAST(ce_start AS DATE) AS d, ce_site AS rs, ex_type AS rt, CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS revenue
  FROM case_event JOIN account_transact ON ce_serial = at_source_key
       JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  WHERE CAST(ce_start AS DATE) > DATE '2024-06-01' GROUP BY 1, 2, 3),
ref AS (
  SELECT rawv.d, TRIM(UPPER(rawv.rs)) AS s, TRIM(UPPER(rawv.rt)) AS t, rawv.exams, rawr.revenue
  FROM rawv LEFT JOIN rawr ON rawv.d = rawr.d AND TRIM(UPPER(rawv.rs)) = TRIM(UPPER(rawr.rs))
       AND TRIM(UPPER(rawv.rt)) = TRIM(UPPER(rawr.rt))),
refg AS (
  SELECT d, s, t, COUNT(*) AS reference_rows, CAST(SUM(exams) AS BIGINT) AS reference_exams,
         CAST(SUM(revenue) AS DECIMAL(38, 2)) AS reference_revenue
  FROM ref GROUP BY 1, 2, 3),
norm AS (SELECT vol.d, vol.s, vol.t, exams, revenue FROM vol LEFT JOIN rev ON vol.d = rev.d AND vol.s = rev.s AND vol.t = rev.t)
SELECT norm.d AS ce_start, norm.s AS ce_site, norm.t AS ex_type, COALESCE(reference_rows, 0) AS reference_rows,
       reference_exams, norm.exams, reference_revenue, norm.revenue
FROM norm LEFT JOIN refg ON norm.d IS NOT DISTINCT FROM refg.d AND norm.s IS NOT DISTINCT FROM refg.s
     AND norm.t IS NOT DISTINCT FROM refg.t
