WITH billed AS (
  SELECT at_source_key AS c, jo_ref_key AS e FROM account_transact JOIN account_journal ON jo_at_serial = at_serial)
SELECT ce_serial, ex_serial, CAST(ANY_VALUE(ce_start) AS DATE) AS ce_start, ANY_VALUE(TRIM(UPPER(ce_site))) AS ce_site,
       ANY_VALUE(TRIM(UPPER(ex_type))) AS ex_type, ANY_VALUE(ce_status) AS ce_status, CAST(SUM(cx_quantity) AS BIGINT) AS quantity,
       ce_serial IN (SELECT c FROM billed) AS case_billed
FROM case_event JOIN case_procedure ON ce_serial = cx_ce_serial JOIN exams ON cx_key = ex_serial
WHERE CAST(ce_start AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2025-06-15'
  AND NOT EXISTS (SELECT 1 FROM billed WHERE c = ce_serial AND e = ex_serial)
GROUP BY ce_serial, ex_serial HAVING SUM(cx_quantity) > 0
