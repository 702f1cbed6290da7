WITH v AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) > DATE '2024-06-01'
  GROUP BY CAST(ce_start AS DATE), ce_site, ex_type),
r AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(jo_amount) AS DECIMAL(28,2)) AS revenue
  FROM case_event JOIN account_transact ON ce_serial = at_source_key
       JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  WHERE CAST(ce_start AS DATE) > DATE '2024-06-01'
  GROUP BY CAST(ce_start AS DATE), ce_site, ex_type)
SELECT CAST(month(v.d) AS INT) AS month, CAST(day(v.d) AS INT) AS day, v.d AS ce_start, v.s AS ce_site, v.t AS ex_type, v.exams, r.revenue
FROM v LEFT JOIN r ON v.d = r.d AND v.s = r.s AND v.t = r.t
ORDER BY 3, 4, 5 NULLS LAST
