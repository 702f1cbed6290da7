WITH c AS (
  SELECT *,
         CASE WHEN month(date_value) >= 7 THEN year(date_value) ELSE year(date_value) - 1 END AS fy,
         make_date(year(date_value), 1, 1) AS jan1
  FROM fiscal_dates),
r AS (
  SELECT *,
         CAST(year(date_value) AS VARCHAR) AS r_year,
         CAST(month(date_value) AS VARCHAR) AS r_month,
         CAST(day(date_value) AS VARCHAR) AS r_day,
         strftime(date_value, '%A') AS r_day_name,
         strftime(date_value, '%B') AS r_month_name,
         CAST(CAST(floor((date_diff('day', jan1, date_value) + dayofweek(jan1)) / 7) AS INT) + 1 AS VARCHAR) AS r_week_number,
         'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || '/' || lpad(CAST((fy + 1) % 100 AS VARCHAR), 2, '0') AS r_financial_year,
         CAST(CAST(floor((date_diff('day', make_date(fy, 7, 1), date_value) + isodow(make_date(fy, 7, 1)) - 1) / 7) AS INT) + 1 AS VARCHAR) AS r_financial_week
  FROM c),
pairs AS (
  SELECT date_value, 'year' AS attribute, CAST(year AS VARCHAR) AS calendar_value, r_year AS rule_value FROM r
  UNION ALL SELECT date_value, 'month', CAST(month AS VARCHAR), r_month FROM r
  UNION ALL SELECT date_value, 'day', CAST(day AS VARCHAR), r_day FROM r
  UNION ALL SELECT date_value, 'day_name', day_name, r_day_name FROM r
  UNION ALL SELECT date_value, 'month_name', month_name, r_month_name FROM r
  UNION ALL SELECT date_value, 'week_number', CAST(week_number AS VARCHAR), r_week_number FROM r
  UNION ALL SELECT date_value, 'financial_year', financial_year, r_financial_year FROM r
  UNION ALL SELECT date_value, 'financial_week', CAST(financial_week AS VARCHAR), r_financial_week FROM r)
SELECT date_value, attribute, calendar_value, rule_value FROM pairs
WHERE calendar_value IS DISTINCT FROM rule_value
