SELECT CAST(ce_start AS DATE) AS ce_start, TRIM(UPPER(ce_site)) AS ce_site, TRIM(UPPER(ex_type)) AS ex_type,
       CAST(SUM(cx_quantity) AS BIGINT) AS exams
FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
WHERE CAST(ce_start AS DATE) > DATE '2024-06-01'
GROUP BY 1, 2, 3
