-- continues snapshot_parts.sql
SELECT current_year, is_leap FROM leap
