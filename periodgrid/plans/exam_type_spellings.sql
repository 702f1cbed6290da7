WITH per_exam AS (SELECT cx_key, COUNT(*) AS n FROM case_procedure GROUP BY cx_key)
SELECT ex_type AS ex_type_raw, TRIM(UPPER(ex_type)) AS code, COUNT(*) AS exams,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS procedure_rows,
       COALESCE(TRIM(UPPER(ex_type)) IN (SELECT sl_key FROM modalities), FALSE) AS known
FROM exams LEFT JOIN per_exam ON ex_serial = cx_key GROUP BY ex_type
