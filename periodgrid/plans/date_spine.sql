-- continues snapshot_parts.sql
SELECT date, date IN (SELECT date_value FROM fiscal_dates) AS in_calendar FROM spine
