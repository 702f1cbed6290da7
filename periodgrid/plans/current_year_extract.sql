WITH vol AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-06-15'
  GROUP BY 1, 2, 3),
rev AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS revenue
  FROM case_event JOIN account_transact ON ce_serial = at_source_key
       JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-06-15'
  GROUP BY 1, 2, 3)
SELECT vol.d AS ce_start, vol.s AS ce_site, vol.t AS ex_type, exams, revenue
FROM vol LEFT JOIN rev ON vol.d = rev.d AND vol.s = rev.s AND vol.t = rev.t
