-- Every distinct event delivered to every connection open at its time that may see it.
SELECT DISTINCT a.id, s.sub_id, s.uid, a.owner_id
FROM activity_log a JOIN subscriptions s
  ON s.opened_at <= a.timestamp AND (s.closed_at IS NULL OR a.timestamp < s.closed_at)
 AND (a.owner_id IS NULL OR a.owner_id = s.uid)
