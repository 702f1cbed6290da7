SELECT date_value, CASE WHEN regexp_full_match(date_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN TRY_CAST(substr(date_value, 1, 10) AS DATE) END AS holiday_date, public_holiday FROM public_holidays
