-- The 100 newest visible events of every connected account.
WITH accounts AS (SELECT DISTINCT uid FROM subscriptions),
events AS (SELECT DISTINCT id, timestamp, owner_id FROM activity_log),
visible AS (
  SELECT a.uid, e.id, e.timestamp FROM accounts a JOIN events e ON e.owner_id = a.uid OR e.owner_id IS NULL
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, id DESC)::INTEGER AS rank, id, timezone('UTC', timestamp) AS timestamp
FROM visible QUALIFY rank <= 100
