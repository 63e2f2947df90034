-- Staff's quality score: capped penalties for missing cells and for rule findings on numeric columns other than id.
WITH v AS (
  SELECT column_name, x FROM (
    UNPIVOT (SELECT age::DOUBLE AS age, salary::DOUBLE AS salary, rating, experience::DOUBLE AS experience,
                    bonus::DOUBLE AS bonus, gross_pay, commission, badge_no::DOUBLE AS badge_no,
                    remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days, incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(*) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
), cols(column_name) AS (
  VALUES ('age'), ('salary'), ('rating'), ('experience'), ('bonus'), ('gross_pay'), ('commission'),
         ('badge_no'), ('remote'), ('sick_days'), ('incidents'), ('overtime')
), s AS (
  SELECT column_name, count(x) AS n, count(DISTINCT x) AS d, avg(x) AS mean, stddev_samp(x) AS std,
         CASE WHEN count(x) < 3 OR min(x) = max(x) THEN NULL ELSE skewness(x) END AS skew
  FROM v GROUP BY column_name
), o AS (
  SELECT v.column_name, count(*) FILTER (WHERE s.std > 0 AND abs((v.x - s.mean) / s.std) > 3) AS outliers
  FROM v JOIN s USING (column_name) GROUP BY v.column_name
), st AS (
  SELECT cols.column_name, coalesce(s.n, 0) AS n, s.d, s.mean, s.std, s.skew, coalesce(o.outliers, 0) AS outliers,
         coalesce(s.n, 0) > 0 AND (s.std = 0 OR s.d <= 2) AS near_constant
  FROM cols LEFT JOIN s USING (column_name) LEFT JOIN o USING (column_name)
), issues AS (
  SELECT 'info' AS severity FROM st WHERE n = 0
  UNION ALL SELECT 'info' FROM st WHERE n > 0 AND near_constant
  UNION ALL SELECT 'warning' FROM st WHERE n > 0 AND NOT near_constant AND abs(skew) > 2.0
  UNION ALL SELECT 'critical' FROM st WHERE n > 0 AND NOT near_constant AND 100.0 * outliers / n > 5.0
  UNION ALL SELECT 'info' FROM st WHERE n > 0 AND NOT near_constant AND mean <> 0 AND std / abs(mean) < 0.001
), counts AS (
  SELECT count(*) FILTER (WHERE severity = 'critical') AS critical,
         count(*) FILTER (WHERE severity = 'warning') AS warning,
         count(*) FILTER (WHERE severity = 'info') AS info
  FROM issues
), miss AS (
  SELECT count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE salary IS NULL)
       + count(*) FILTER (WHERE department IS NULL) + count(*) FILTER (WHERE status IS NULL)
       + count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) + count(*) FILTER (WHERE experience IS NULL)
       + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE bonus IS NULL)
       + count(*) FILTER (WHERE gross_pay IS NULL OR isnan(gross_pay))
       + count(*) FILTER (WHERE commission IS NULL OR isnan(commission)) + count(*) FILTER (WHERE badge_no IS NULL)
       + count(*) FILTER (WHERE remote IS NULL) + count(*) FILTER (WHERE sick_days IS NULL)
       + count(*) FILTER (WHERE incidents IS NULL) + count(*) FILTER (WHERE overtime IS NULL OR isnan(overtime))
       + count(*) FILTER (WHERE hired_at IS NULL) + count(*) FILTER (WHERE notes IS NULL) AS missing_cells,
         count(*) * 19 AS cells
  FROM staff
), p AS (
  SELECT missing_cells, cells, critical, warning, info,
         least(100.0 * missing_cells / cells, 40.0) AS missing_penalty,
         0.0 AS duplicate_penalty,
         least(15 * critical + 5 * warning + 2 * info, 50)::DOUBLE AS issue_penalty
  FROM miss, counts WHERE cells > 0
)
SELECT missing_cells::BIGINT AS missing_cells, cells::BIGINT AS cells, critical::INTEGER AS critical,
       warning::INTEGER AS warning, info::INTEGER AS info, missing_penalty::DOUBLE AS missing_penalty,
       duplicate_penalty::DOUBLE AS duplicate_penalty, issue_penalty,
       greatest(10.0, least(100.0, round_even((100.0 - missing_penalty - duplicate_penalty - issue_penalty) * 100, 0) / 100 + 0.0))::DOUBLE AS score
FROM p
