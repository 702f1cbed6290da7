-- continues snapshot_parts.sql
SELECT * FROM aligned
