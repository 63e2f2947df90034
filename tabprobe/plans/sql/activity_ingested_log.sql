-- The activity log with one row per event id and defaults filled.
SELECT DISTINCT id, timezone('UTC', timestamp) AS timestamp, coalesce(level, 'INFO') AS level, coalesce(source, 'SYSTEM') AS source, message, owner_id
FROM activity_log
