WITH exam_days AS (
  SELECT CAST(ce_start AS DATE) AS day, TRIM(UPPER(ce_site)) AS site, TRIM(UPPER(ex_type)) AS type, CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2025-06-15' GROUP BY 1, 2, 3),
revenue_days AS (
  SELECT CAST(ce_start AS DATE) AS day, TRIM(UPPER(ce_site)) AS site, TRIM(UPPER(ex_type)) AS type, CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS revenue
  FROM case_event JOIN account_transact ON ce_serial = at_source_key JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  GROUP BY 1, 2, 3),
fact AS (SELECT exam_days.*, revenue FROM exam_days LEFT JOIN revenue_days USING (day, site, type)),
types AS (
  SELECT site, type, SUM(COALESCE(exams, 0)) FILTER (WHERE day >= DATE '2024-07-01') AS x, SUM(COALESCE(revenue, 0)) FILTER (WHERE day >= DATE '2024-07-01') AS r,
         SUM(COALESCE(exams, 0)) FILTER (WHERE day < DATE '2024-07-01') AS xp, SUM(COALESCE(revenue, 0)) FILTER (WHERE day < DATE '2024-07-01') AS rp
  FROM fact WHERE day <= DATE '2024-06-15' OR day >= DATE '2024-07-01' GROUP BY 1, 2),
filled AS (SELECT site, COALESCE(x, 0) AS x, COALESCE(r, 0) AS r, COALESCE(xp, 0) AS xp, COALESCE(rp, 0) AS rp FROM types),
clinics_sums AS (
  SELECT site, SUM(x) AS x, SUM(r) AS r, SUM(xp) AS xp, SUM(rp) AS rp, SUM(CASE WHEN xp > 0 THEN CAST(x AS DOUBLE) * CAST(rp AS DOUBLE) / xp ELSE CAST(r AS DOUBLE) END) AS p
  FROM filled GROUP BY 1),
rounded AS (
  SELECT *, CAST(ROUND(p, 2) AS DECIMAL(28, 2)) AS pr, CAST(ROUND(CASE WHEN xp > 0 THEN CAST(x AS DOUBLE) * CAST(rp AS DOUBLE) / xp ELSE p END, 2) AS DECIMAL(28, 2)) AS v
  FROM clinics_sums)
SELECT site AS clinic_key, CAST(x AS BIGINT) AS exams, CAST(xp AS BIGINT) AS exams_prior, CAST(r AS DECIMAL(28, 2)) AS revenue, CAST(rp AS DECIMAL(28, 2)) AS revenue_prior,
       CAST(v - rp AS DECIMAL(28, 2)) AS volume_effect, CAST(pr - v AS DECIMAL(28, 2)) AS mix_effect, CAST(r - pr AS DECIMAL(28, 2)) AS price_effect
FROM rounded
