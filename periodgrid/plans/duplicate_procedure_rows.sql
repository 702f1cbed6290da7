SELECT cx_serial, COUNT(*) AS copies, MIN(cx_ce_serial) AS cx_ce_serial, MIN(cx_key) AS cx_key,
       MIN(cx_quantity) AS cx_quantity, CAST(MIN(cx_quantity) AS BIGINT) * (COUNT(*) - 1) AS excess_quantity
FROM case_procedure GROUP BY cx_serial HAVING COUNT(*) >= 2
