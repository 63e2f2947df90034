-- The ERROR events of account 1000000000's first page, oldest first.
WITH d AS (SELECT DISTINCT * FROM activity_log WHERE owner_id = 1000000000 OR owner_id IS NULL),
page AS (SELECT *, row_number() OVER (ORDER BY timestamp DESC, id DESC) AS rank FROM d QUALIFY rank <= 100)
SELECT id, timezone('UTC', timestamp) AS timestamp, level, source, message, owner_id FROM page WHERE level = 'ERROR'
