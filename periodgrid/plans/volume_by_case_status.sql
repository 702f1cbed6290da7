WITH cases AS (
  SELECT ce_serial, ce_status FROM case_event WHERE CAST(ce_start AS DATE) > DATE '2024-06-01'),
vol AS (
  SELECT ce_status, COUNT(*) AS procedure_rows, CAST(SUM(cx_quantity) AS BIGINT) AS exams
  FROM case_procedure JOIN exams ON cx_key = ex_serial JOIN cases ON cx_ce_serial = ce_serial
  GROUP BY ce_status),
rev AS (
  SELECT ce_status, COUNT(*) AS journal_lines, CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS revenue
  FROM account_journal JOIN exams ON jo_ref_key = ex_serial
       JOIN account_transact ON jo_at_serial = at_serial JOIN cases ON at_source_key = ce_serial
  GROUP BY ce_status)
SELECT COALESCE(vol.ce_status, rev.ce_status) AS ce_status, COALESCE(procedure_rows, 0) AS procedure_rows, exams,
       COALESCE(journal_lines, 0) AS journal_lines, revenue
FROM vol FULL OUTER JOIN rev ON vol.ce_status = rev.ce_status
