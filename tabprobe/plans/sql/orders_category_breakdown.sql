-- Count and share of every distinct value of the text columns of orders.
WITH v AS (
  SELECT 'o_orderstatus' AS column_name, o_orderstatus AS value FROM orders
  UNION ALL SELECT 'o_orderpriority', o_orderpriority FROM orders
)
SELECT column_name, value, value IS NULL AS is_missing, coalesce(value, 'Missing') AS label,
       count(*)::BIGINT AS count,
       round_even(100.0 * count(*) / (SELECT count(*) FROM orders) * 100, 0) / 100 + 0.0 AS percentage
FROM v GROUP BY column_name, value
