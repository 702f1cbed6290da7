SELECT CAST(ce_start AS DATE) AS ce_start, TRIM(UPPER(ce_site)) AS ce_site, TRIM(UPPER(ex_type)) AS ex_type,
       COUNT(*) AS late_lines, CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS late_revenue, MIN(jo_posted) AS first_posted
FROM case_event JOIN account_transact ON ce_serial = at_source_key
     JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
WHERE CAST(ce_start AS DATE) > DATE '2024-06-01' AND jo_posted >= TIMESTAMP '2025-06-16 00:00:00'
GROUP BY 1, 2, 3
