-- Every activity log row with defaults filled, copies kept.
SELECT id, timezone('UTC', timestamp) AS timestamp, coalesce(level, 'INFO') AS level, coalesce(source, 'SYSTEM') AS source, message, owner_id
FROM activity_log
