WITH exam_days AS (
  SELECT CAST(ce_start AS DATE) AS day, TRIM(UPPER(ce_site)) AS site, TRIM(UPPER(ex_type)) AS type, CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2025-06-15' GROUP BY 1, 2, 3),
revenue_days AS (
  SELECT CAST(ce_start AS DATE) AS day, TRIM(UPPER(ce_site)) AS site, TRIM(UPPER(ex_type)) AS type, CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS revenue
  FROM case_event JOIN account_transact ON ce_serial = at_source_key JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  GROUP BY 1, 2, 3),
fact AS (SELECT exam_days.*, revenue FROM exam_days LEFT JOIN revenue_days USING (day, site, type)),
days AS (
  SELECT d, d >= DATE '2024-07-01' AS now, month(d) AS m, isodow(d) < 6 AND d NOT IN (
      SELECT CAST(LEFT(date_value, 10) AS DATE) FROM public_holidays WHERE regexp_full_match(date_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')) AS works
  FROM (SELECT CAST(UNNEST(range(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 DAY)) AS DATE) AS d)),
ranked AS (SELECT *, CASE WHEN works THEN ROW_NUMBER() OVER (PARTITION BY now, m, works ORDER BY d) END AS n FROM days),
partners AS (
  SELECT a.d AS date, b.d AS prior_date FROM (SELECT * FROM ranked WHERE now) a FULL JOIN (SELECT * FROM ranked WHERE NOT now) b ON a.m = b.m AND a.n = b.n)
SELECT COALESCE(a.date, date2) AS date, COALESCE(a.prior_date, prior2) AS prior_date, COALESCE(a.site, b.site) AS clinic_key, COALESCE(a.type, b.type) AS modality_key, a.exams, a.revenue, b.exams AS exams_prior, b.revenue AS revenue_prior
FROM (SELECT * FROM fact JOIN partners ON day = date) a
     FULL JOIN (SELECT fact.*, date AS date2, prior_date AS prior2 FROM fact JOIN partners ON day = prior_date) b
     ON a.date = date2 AND a.prior_date = prior2 AND a.site IS NOT DISTINCT FROM b.site AND a.type IS NOT DISTINCT FROM b.type
