-- Count and share of every distinct value of each purchase_uploads column, nulls labelled Missing.
WITH v AS (
  SELECT 'customer_id' AS column_name, customer_id AS value FROM purchase_uploads
  UNION ALL SELECT 'full_name', full_name FROM purchase_uploads
  UNION ALL SELECT 'email', email FROM purchase_uploads
  UNION ALL SELECT 'gender', gender FROM purchase_uploads
  UNION ALL SELECT 'age', age FROM purchase_uploads
  UNION ALL SELECT 'country', country FROM purchase_uploads
  UNION ALL SELECT 'purchase_amount', purchase_amount FROM purchase_uploads
  UNION ALL SELECT 'purchase_date', purchase_date FROM purchase_uploads
  UNION ALL SELECT 'product_category', product_category FROM purchase_uploads
)
SELECT column_name, value, value IS NULL AS is_missing, coalesce(value, 'Missing') AS label,
       count(*)::BIGINT AS count,
       round_even(100.0 * count(*) / (SELECT count(*) FROM purchase_uploads) * 100, 0) / 100 + 0.0 AS percentage
FROM v GROUP BY column_name, value
