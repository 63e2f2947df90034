-- Events per UTC day, level and source, each event id once, defaults filled.
WITH d AS (
  SELECT DISTINCT CAST(timezone('UTC', timestamp) AS DATE) AS event_date, coalesce(level, 'INFO') AS level,
         coalesce(source, 'SYSTEM') AS source, id
  FROM activity_log
)
SELECT event_date, level, source, count(*)::BIGINT AS events FROM d GROUP BY ALL
