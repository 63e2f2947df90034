-- One unrounded statistics row per staff column: missing cells for all, finite-value statistics for numeric ones.
WITH cols(column_name, ordinal, data_type) AS (
  VALUES ('id', 1, 'bigint'), ('age', 2, 'bigint'), ('salary', 3, 'bigint'), ('department', 4, 'string'),
         ('status', 5, 'string'), ('rating', 6, 'double'), ('experience', 7, 'bigint'), ('city', 8, 'string'),
         ('gender', 9, 'string'), ('bonus', 10, 'bigint'), ('gross_pay', 11, 'double'), ('commission', 12, 'double'),
         ('badge_no', 13, 'bigint'), ('remote', 14, 'bigint'), ('sick_days', 15, 'bigint'), ('incidents', 16, 'bigint'),
         ('overtime', 17, 'double'), ('hired_at', 18, 'timestamp_ntz'), ('notes', 19, 'string')
), m AS (
  SELECT * FROM (VALUES
    ('id', (SELECT count(*) FILTER (WHERE id IS NULL) FROM staff)),
    ('age', (SELECT count(*) FILTER (WHERE age IS NULL) FROM staff)),
    ('salary', (SELECT count(*) FILTER (WHERE salary IS NULL) FROM staff)),
    ('department', (SELECT count(*) FILTER (WHERE department IS NULL) FROM staff)),
    ('status', (SELECT count(*) FILTER (WHERE status IS NULL) FROM staff)),
    ('rating', (SELECT count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) FROM staff)),
    ('experience', (SELECT count(*) FILTER (WHERE experience IS NULL) FROM staff)),
    ('city', (SELECT count(*) FILTER (WHERE city IS NULL) FROM staff)),
    ('gender', (SELECT count(*) FILTER (WHERE gender IS NULL) FROM staff)),
    ('bonus', (SELECT count(*) FILTER (WHERE bonus IS NULL) FROM staff)),
    ('gross_pay', (SELECT count(*) FILTER (WHERE gross_pay IS NULL OR isnan(gross_pay)) FROM staff)),
    ('commission', (SELECT count(*) FILTER (WHERE commission IS NULL OR isnan(commission)) FROM staff)),
    ('badge_no', (SELECT count(*) FILTER (WHERE badge_no IS NULL) FROM staff)),
    ('remote', (SELECT count(*) FILTER (WHERE remote IS NULL) FROM staff)),
    ('sick_days', (SELECT count(*) FILTER (WHERE sick_days IS NULL) FROM staff)),
    ('incidents', (SELECT count(*) FILTER (WHERE incidents IS NULL) FROM staff)),
    ('overtime', (SELECT count(*) FILTER (WHERE overtime IS NULL OR isnan(overtime)) FROM staff)),
    ('hired_at', (SELECT count(*) FILTER (WHERE hired_at IS NULL) FROM staff)),
    ('notes', (SELECT count(*) FILTER (WHERE notes IS NULL) FROM staff))
  ) t(column_name, missing)
), v AS (
  SELECT column_name, x FROM (
    UNPIVOT (SELECT id::DOUBLE AS id, age::DOUBLE AS age, salary::DOUBLE AS salary, rating,
                    experience::DOUBLE AS experience, bonus::DOUBLE AS bonus, gross_pay, commission,
                    badge_no::DOUBLE AS badge_no, remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days,
                    incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(*) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
), s AS (
  SELECT column_name, count(x) AS finite, count(DISTINCT x) AS distinct_values, avg(x) AS mean,
         stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
         CASE WHEN count(x) < 3 OR min(x) = max(x) THEN NULL ELSE skewness(x) END AS skewness
  FROM v GROUP BY column_name
), o AS (
  SELECT v.column_name, count(*) FILTER (WHERE s.std > 0 AND abs((v.x - s.mean) / s.std) > 3) AS outliers
  FROM v JOIN s USING (column_name) GROUP BY v.column_name
), numeric_cols(column_name) AS (
  VALUES ('id'), ('age'), ('salary'), ('rating'), ('experience'), ('bonus'), ('gross_pay'), ('commission'),
         ('badge_no'), ('remote'), ('sick_days'), ('incidents'), ('overtime')
)
SELECT c.column_name, c.ordinal::INTEGER AS ordinal, c.data_type, lower(c.column_name) = 'id' AS is_id,
       (SELECT count(*) FROM staff)::BIGINT AS rows, m.missing::BIGINT AS missing,
       CASE WHEN n.column_name IS NOT NULL THEN coalesce(s.finite, 0) END::BIGINT AS finite,
       CASE WHEN n.column_name IS NOT NULL THEN coalesce(s.distinct_values, 0) END::BIGINT AS "distinct",
       s.mean, s.std, s.min, s.max, s.skewness,
       CASE WHEN n.column_name IS NOT NULL THEN coalesce(o.outliers, 0) END::BIGINT AS outliers
FROM cols c JOIN m USING (column_name)
LEFT JOIN numeric_cols n ON n.column_name = c.column_name
LEFT JOIN s ON s.column_name = c.column_name
LEFT JOIN o ON o.column_name = c.column_name
