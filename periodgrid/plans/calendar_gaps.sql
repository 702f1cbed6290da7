-- continues snapshot_parts.sql
,
days AS (SELECT CAST(unnest(generate_series(MIN(date_value), MAX(date_value), INTERVAL 1 DAY)) AS DATE) AS date FROM fiscal_dates)
SELECT date, date IN (SELECT d FROM cur UNION SELECT date FROM aligned) AS has_facts
FROM days WHERE date NOT IN (SELECT date_value FROM fiscal_dates)
