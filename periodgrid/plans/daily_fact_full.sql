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
  GROUP BY 1, 2, 3)
SELECT CAST(month(COALESCE(vol.d, rev.d)) AS INT) AS month, CAST(day(COALESCE(vol.d, rev.d)) AS INT) AS day,
       COALESCE(vol.d, rev.d) AS ce_start,
       CASE WHEN vol.d IS NULL THEN rev.s ELSE vol.s END AS ce_site,
       CASE WHEN vol.d IS NULL THEN rev.t ELSE vol.t END AS ex_type, exams, revenue
FROM vol FULL OUTER JOIN rev ON vol.d = rev.d AND vol.s = rev.s AND vol.t = rev.t
