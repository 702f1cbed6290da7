WITH r AS (
  SELECT CASE WHEN c.ce_serial IS NULL THEN 'no_case' WHEN c.ce_start IS NULL THEN 'no_start'
              WHEN e.ex_serial IS NULL THEN 'no_exam' END AS reason, cx_quantity
  FROM case_procedure p LEFT JOIN case_event c ON p.cx_ce_serial = c.ce_serial
       LEFT JOIN exams e ON p.cx_key = e.ex_serial)
SELECT reason, COUNT(*) AS procedure_rows, CAST(SUM(cx_quantity) AS BIGINT) AS quantity
FROM r WHERE reason IS NOT NULL GROUP BY reason
