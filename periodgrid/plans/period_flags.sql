SELECT date_value,
       CASE WHEN date_value BETWEEN DATE '2025-06-01' AND DATE '2025-06-15' THEN 1 ELSE 0 END AS MTD,
       CASE WHEN date_value BETWEEN DATE '2024-07-01' AND DATE '2025-06-15' THEN 1 ELSE 0 END AS FYTD
FROM fiscal_dates
