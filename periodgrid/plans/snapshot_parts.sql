WITH vol AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2025-06-15'
  GROUP BY 1, 2, 3),
rev AS (
  SELECT CAST(ce_start AS DATE) AS d, TRIM(UPPER(ce_site)) AS s, TRIM(UPPER(ex_type)) AS t,
         CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS revenue
  FROM case_event JOIN account_transact ON ce_serial = at_source_key
       JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2025-06-15'
  GROUP BY 1, 2, 3),
fact AS (SELECT vol.d, vol.s, vol.t, exams, revenue FROM vol LEFT JOIN rev ON vol.d = rev.d AND vol.s = rev.s AND vol.t = rev.t),
cur AS (SELECT * FROM fact WHERE d BETWEEN DATE '2024-07-01' AND DATE '2025-06-15'),
pri AS (SELECT * FROM fact WHERE d BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'),
cy AS (SELECT CAST(year(MIN(d)) AS INT) AS current_year FROM cur),
leap AS (SELECT current_year, (current_year % 4 = 0 AND current_year % 100 <> 0) OR current_year % 400 = 0 AS is_leap FROM cy),
pri_kept AS (
  SELECT pri.*, CAST(pri.d + INTERVAL 1 YEAR AS DATE) AS nd FROM pri, leap
  WHERE is_leap OR NOT (month(pri.d) = 2 AND day(pri.d) = 29)),
aligned AS (
  SELECT nd AS date, s AS clinic_key, t AS modality_key, exams AS exams_prior, revenue AS revenue_prior
  FROM (SELECT *, row_number() OVER (PARTITION BY nd, s, t ORDER BY d) AS rn FROM pri_kept) WHERE rn = 1),
spine AS (SELECT date_value AS date FROM fiscal_dates UNION SELECT d FROM cur UNION SELECT date FROM aligned),
grid AS (
  SELECT spine.date, f.year, f.month, f.day, f.day_name, f.month_name, f.week_number, f.financial_year,
         f.financial_week, f.date_value AS cal_date,
         c.sl_key AS clinic_key, c.clinic_short AS clinic, c.clinic_description,
         m.sl_key AS modality_key, m.modality_short AS modality, m.modality_description
  FROM spine LEFT JOIN fiscal_dates f ON spine.date = f.date_value CROSS JOIN clinics c CROSS JOIN modalities m),
hol AS (SELECT CASE WHEN regexp_full_match(date_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN TRY_CAST(substr(date_value, 1, 10) AS DATE) END AS hd, public_holiday FROM public_holidays),
snap AS (
  SELECT g.date, COALESCE(g.year, 0) AS year, COALESCE(g.month, 0) AS month, COALESCE(g.day, 0) AS day,
         g.day_name, g.month_name, COALESCE(g.week_number, 0) AS week_number, g.financial_year,
         COALESCE(g.financial_week, 0) AS financial_week,
         CASE WHEN g.cal_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-15' THEN 1 ELSE 0 END AS MTD,
         CASE WHEN g.cal_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-15' THEN 1 ELSE 0 END AS FYTD,
         g.clinic_key, g.clinic, g.clinic_description, g.modality_key, g.modality, g.modality_description,
         CASE WHEN b.budget_exams_amount IS NULL OR isnan(b.budget_exams_amount) THEN 0.0 ELSE b.budget_exams_amount END AS budget_exams,
         CASE WHEN b.budget_revenue_amount IS NULL OR isnan(b.budget_revenue_amount) THEN 0.0 ELSE b.budget_revenue_amount END AS budget_revenue,
         COALESCE(CAST(cur.exams AS DOUBLE), 0.0) AS exams, COALESCE(CAST(cur.revenue AS DOUBLE), 0.0) AS revenue,
         COALESCE(CAST(a.exams_prior AS DOUBLE), 0.0) AS exams_prior,
         COALESCE(CAST(a.revenue_prior AS DOUBLE), 0.0) AS revenue_prior,
         hol.public_holiday
  FROM grid g
  LEFT JOIN budget b ON b.date = g.date AND b.clinic = g.clinic AND b.modality = g.modality
  LEFT JOIN cur ON cur.d = g.date AND cur.s = g.clinic_key AND cur.t = g.modality_key
  LEFT JOIN aligned a ON a.date = g.date AND a.clinic_key = g.clinic_key AND a.modality_key = g.modality_key
  LEFT JOIN hol ON hol.hd = g.date)
