-- Distinct values per purchase_uploads column, null counted as one value.
WITH v AS (
  SELECT 'customer_id' AS column_name, 1 AS ordinal, customer_id AS value FROM purchase_uploads
  UNION ALL SELECT 'full_name', 2, full_name FROM purchase_uploads
  UNION ALL SELECT 'email', 3, email FROM purchase_uploads
  UNION ALL SELECT 'gender', 4, gender FROM purchase_uploads
  UNION ALL SELECT 'age', 5, age FROM purchase_uploads
  UNION ALL SELECT 'country', 6, country FROM purchase_uploads
  UNION ALL SELECT 'purchase_amount', 7, purchase_amount FROM purchase_uploads
  UNION ALL SELECT 'purchase_date', 8, purchase_date FROM purchase_uploads
  UNION ALL SELECT 'product_category', 9, product_category FROM purchase_uploads
)
SELECT column_name, ordinal::INTEGER AS ordinal,
       (count(DISTINCT value) + CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS unique_values
FROM v GROUP BY column_name, ordinal
