-- First page (100 events) of account 1000000000's feed: own and ownerless events, newest first.
WITH d AS (SELECT DISTINCT * FROM activity_log WHERE owner_id = 1000000000 OR owner_id IS NULL)
SELECT row_number() OVER (ORDER BY timestamp DESC, id DESC)::BIGINT AS rank, id, timezone('UTC', timestamp) AS timestamp, level, source, message, owner_id
FROM d QUALIFY rank <= 100
