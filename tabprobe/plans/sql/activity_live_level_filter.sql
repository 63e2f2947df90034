-- ERROR deliveries of the live feed, a NULL level read as INFO.
SELECT DISTINCT a.id, s.sub_id, s.uid, coalesce(a.level, 'INFO') AS level
FROM activity_log a JOIN subscriptions s
  ON s.opened_at <= a.timestamp AND (s.closed_at IS NULL OR a.timestamp < s.closed_at)
 AND (a.owner_id IS NULL OR a.owner_id = s.uid)
WHERE coalesce(a.level, 'INFO') = 'ERROR'
