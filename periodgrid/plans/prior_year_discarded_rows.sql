-- continues snapshot_parts.sql
,
dropped AS (
  SELECT pri.d, pri.s, pri.t, pri.exams, pri.revenue, 'not_leap' AS reason FROM pri, leap
  WHERE NOT is_leap AND month(pri.d) = 2 AND day(pri.d) = 29
  UNION ALL
  SELECT d, s, t, exams, revenue, 'duplicate' FROM (
    SELECT *, MIN(d) OVER (PARTITION BY nd, s, t) AS first_d FROM pri_kept) WHERE d > first_d)
SELECT d AS ce_start, s AS ce_site, t AS ex_type, exams, revenue, reason FROM dropped
