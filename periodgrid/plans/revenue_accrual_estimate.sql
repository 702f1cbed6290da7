WITH RECURSIVE lines AS (
  SELECT year(ce_start) * 12 + month(ce_start) - 1 AS m, year(jo_posted) * 12 + month(jo_posted) - 1 AS p, jo_amount
  FROM case_event JOIN account_transact ON ce_serial = at_source_key JOIN account_journal ON jo_at_serial = at_serial JOIN exams ON jo_ref_key = ex_serial
  WHERE CAST(ce_start AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2025-05-31' AND jo_posted < TIMESTAMP '2025-06-01'),
cells AS (
  SELECT m, k, COALESCE((SELECT SUM(jo_amount) FROM lines l WHERE l.m = t.m AND l.p <= t.m + k), 0) AS c
  FROM (SELECT UNNEST(range(2023 * 12 + 6, 2025 * 12 + 5)) AS m) t, (SELECT UNNEST(range(0, 23)) AS k) WHERE m + k <= 2025 * 12 + 4),
growth AS (
  SELECT a.k, CASE WHEN SUM(a.c) = 0 THEN 1 ELSE CAST(SUM(b.c) AS DOUBLE) / CAST(SUM(a.c) AS DOUBLE) END AS f
  FROM cells a JOIN cells b ON a.m = b.m AND b.k = a.k + 1 GROUP BY 1),
ahead AS (
  SELECT 22 AS k, CAST(1 AS DOUBLE) AS factor
  UNION ALL SELECT growth.k, factor * f FROM ahead JOIN growth ON growth.k = ahead.k - 1)
SELECT CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, CAST(k AS INT) AS age, CAST(c AS DECIMAL(28, 2)) AS posted, factor,
       CAST(ROUND(CAST(c AS DOUBLE) * factor, 2) AS DECIMAL(28, 2)) AS expected, CAST(ROUND(CAST(c AS DOUBLE) * factor, 2) AS DECIMAL(28, 2)) - CAST(c AS DECIMAL(28, 2)) AS accrual
FROM cells JOIN ahead USING (k) WHERE m + k = 2025 * 12 + 4
