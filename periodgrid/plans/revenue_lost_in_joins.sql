WITH r AS (
  SELECT CASE WHEN t.at_serial IS NULL THEN 'no_transaction' WHEN c.ce_serial IS NULL THEN 'no_case'
              WHEN c.ce_start IS NULL THEN 'no_start' WHEN e.ex_serial IS NULL THEN 'no_exam' END AS reason, jo_amount
  FROM account_journal j LEFT JOIN account_transact t ON j.jo_at_serial = t.at_serial
       LEFT JOIN case_event c ON t.at_source_key = c.ce_serial
       LEFT JOIN exams e ON j.jo_ref_key = e.ex_serial)
SELECT reason, COUNT(*) AS lines, CAST(SUM(jo_amount) AS DECIMAL(28, 2)) AS amount
FROM r WHERE reason IS NOT NULL GROUP BY reason
