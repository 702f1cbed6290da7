-- continues snapshot_parts.sql
SELECT * FROM snap
