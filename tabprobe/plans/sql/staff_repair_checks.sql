-- Whether each requested repair would be applied, skipped or rejected against staff's columns.
WITH cols(column_name, is_numeric) AS (
  VALUES ('id', true), ('age', true), ('salary', true), ('department', false), ('status', false), ('rating', true),
         ('experience', true), ('city', false), ('gender', false), ('bonus', true), ('gross_pay', true),
         ('commission', true), ('badge_no', true), ('remote', true), ('sick_days', true), ('incidents', true),
         ('overtime', true), ('hired_at', false), ('notes', false)
), r AS (
  SELECT q.*, c.is_numeric,
         coalesce(max(CASE WHEN q.action = 'drop_column' THEN 1 ELSE 0 END) OVER (
           PARTITION BY q.request_id, q.column_name ORDER BY q.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS dropped
  FROM repair_requests q LEFT JOIN cols c ON c.column_name = q.column_name
)
SELECT request_id, seq, action, column_name,
       CASE WHEN is_numeric IS NULL OR dropped = 1 THEN 'skipped_unknown_column'
            WHEN action NOT IN ('drop_column', 'fill_missing', 'log_transform', 'cap_outliers') THEN 'skipped_unknown_action'
            WHEN action = 'fill_missing' AND strategy IS NOT NULL AND strategy NOT IN ('median', 'mean') THEN 'error_strategy'
            WHEN action = 'fill_missing' AND NOT is_numeric THEN 'error_not_numeric'
            WHEN action IN ('log_transform', 'cap_outliers') AND NOT is_numeric THEN 'skipped_not_numeric'
            ELSE 'applied' END AS status
FROM r
