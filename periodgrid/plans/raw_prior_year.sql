WITH v AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
  GROUP BY CAST(ce_start AS DATE), ce_site, ex_type),
r AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(jo_amount) AS DECIMAL(28,2)) AS revenue
  FROM case_event JOIN account_transact ON ce_serial = at_source_key
       JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
  GROUP BY CAST(ce_start AS DATE), ce_site, ex_type),
f AS (SELECT v.*, r.revenue FROM v LEFT JOIN r ON v.d = r.d AND v.s = r.s AND v.t = r.t),
y AS (
  SELECT year(MIN(CAST(ce_start AS DATE))) AS y
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-06-15'),
n AS (
  SELECT CAST(d + INTERVAL 1 YEAR AS DATE) AS date, s, t, exams, revenue,
         ROW_NUMBER() OVER (PARTITION BY d + INTERVAL 1 YEAR, s, t ORDER BY d, exams NULLS LAST, revenue NULLS LAST) AS place,
         COUNT(*) OVER (PARTITION BY d + INTERVAL 1 YEAR, s, t) - 1 AS discarded_rows
  FROM f, y WHERE NOT (month(d) = 2 AND day(d) = 29) OR y.y % 4 = 0 AND (y.y % 100 <> 0 OR y.y % 400 = 0))
SELECT date, s AS clinic_key, t AS modality_key, exams AS exams_prior, revenue AS revenue_prior, discarded_rows FROM n WHERE place = 1
