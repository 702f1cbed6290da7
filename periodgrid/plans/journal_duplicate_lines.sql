SELECT jo_serial, COUNT(*) AS copies, MIN(jo_at_serial) AS jo_at_serial, MIN(jo_ref_key) AS jo_ref_key,
       MIN(jo_amount) AS jo_amount, MIN(jo_posted) AS jo_posted,
       CAST(MIN(jo_amount) * (COUNT(*) - 1) AS DECIMAL(28, 2)) AS excess_amount
FROM account_journal GROUP BY jo_serial HAVING COUNT(*) >= 2
