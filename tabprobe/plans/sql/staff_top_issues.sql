-- The three most severe rule findings of staff: critical, warning, info; then column order, then rule order.
WITH v AS (
  SELECT column_name, x FROM (
    UNPIVOT (SELECT age::DOUBLE AS age, salary::DOUBLE AS salary, rating, experience::DOUBLE AS experience,
                    bonus::DOUBLE AS bonus, gross_pay, commission, badge_no::DOUBLE AS badge_no,
                    remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days, incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(*) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
), cols(column_name, ordinal) AS (
  VALUES ('age', 2), ('salary', 3), ('rating', 6), ('experience', 7), ('bonus', 10), ('gross_pay', 11),
         ('commission', 12), ('badge_no', 13), ('remote', 14), ('sick_days', 15), ('incidents', 16), ('overtime', 17)
), s AS (
  SELECT column_name, count(x) AS n, count(DISTINCT x) AS d, avg(x) AS mean, stddev_samp(x) AS std,
         CASE WHEN count(x) < 3 OR min(x) = max(x) THEN NULL ELSE skewness(x) END AS skew
  FROM v GROUP BY column_name
), o AS (
  SELECT v.column_name, count(*) FILTER (WHERE s.std > 0 AND abs((v.x - s.mean) / s.std) > 3) AS outliers
  FROM v JOIN s USING (column_name) GROUP BY v.column_name
), st AS (
  SELECT cols.column_name, cols.ordinal, coalesce(s.n, 0) AS n, s.d, s.mean, s.std, s.skew, coalesce(o.outliers, 0) AS outliers,
         coalesce(s.n, 0) > 0 AND (s.std = 0 OR s.d <= 2) AS near_constant
  FROM cols LEFT JOIN s USING (column_name) LEFT JOIN o USING (column_name)
), issues AS (
  SELECT column_name, ordinal, 1 AS rule_order, 'no_data' AS rule, 'info' AS severity FROM st WHERE n = 0
  UNION ALL SELECT column_name, ordinal, 2, 'near_constant', 'info' FROM st WHERE n > 0 AND near_constant
  UNION ALL SELECT column_name, ordinal, 3, 'skew', 'warning' FROM st WHERE n > 0 AND NOT near_constant AND abs(skew) > 2.0
  UNION ALL SELECT column_name, ordinal, 4, 'outliers', 'critical' FROM st
            WHERE n > 0 AND NOT near_constant AND 100.0 * outliers / n > 5.0
  UNION ALL SELECT column_name, ordinal, 5, 'low_cv', 'info' FROM st
            WHERE n > 0 AND NOT near_constant AND mean <> 0 AND std / abs(mean) < 0.001
)
SELECT row_number() OVER (ORDER BY CASE severity WHEN 'critical' THEN 3 WHEN 'warning' THEN 2 ELSE 1 END DESC,
                                   ordinal, rule_order)::INTEGER AS rank,
       column_name, rule, severity
FROM issues QUALIFY rank <= 3
