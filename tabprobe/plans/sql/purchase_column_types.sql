-- The type a CSV load would give each purchase_uploads column, after missing tokens become NULL.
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
), c AS (
  SELECT column_name, ordinal,
         CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                             '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END AS value
  FROM v
), k AS (
  SELECT column_name, ordinal,
         count(value) AS present,
         count(value) FILTER (WHERE NOT regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS non_numeric,
         count(value) FILTER (WHERE NOT (regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)) AS non_integer
  FROM c GROUP BY column_name, ordinal
)
SELECT column_name, ordinal::INTEGER AS ordinal,
       CASE WHEN present = 0 THEN 'double' WHEN non_integer = 0 THEN 'bigint' WHEN non_numeric = 0 THEN 'double' ELSE 'string' END AS inferred_type,
       present::BIGINT AS present, non_numeric::BIGINT AS non_numeric
FROM k
