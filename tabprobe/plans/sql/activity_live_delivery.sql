-- Every distinct event, defaults filled, delivered to every open connection allowed to see it.
SELECT DISTINCT s.sub_id, s.uid, a.id, timezone('UTC', a.timestamp) AS timestamp, coalesce(a.level, 'INFO') AS level,
       coalesce(a.source, 'SYSTEM') AS source, a.message, a.owner_id
FROM activity_log a JOIN subscriptions s
  ON s.opened_at <= a.timestamp AND (s.closed_at IS NULL OR a.timestamp < s.closed_at)
 AND (a.owner_id IS NULL OR a.owner_id = s.uid)
