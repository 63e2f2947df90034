-- Bias-corrected sample skewness of every numeric staff column other than id.
WITH cols(column_name) AS (
  VALUES ('age'), ('salary'), ('rating'), ('experience'), ('bonus'), ('gross_pay'), ('commission'),
         ('badge_no'), ('remote'), ('sick_days'), ('incidents'), ('overtime')
), v AS (
  SELECT column_name, x FROM (
    UNPIVOT (SELECT age::DOUBLE AS age, salary::DOUBLE AS salary, rating, experience::DOUBLE AS experience,
                    bonus::DOUBLE AS bonus, gross_pay, commission, badge_no::DOUBLE AS badge_no,
                    remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days, incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(*) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
), s AS (
  SELECT column_name, count(x) AS n,
         CASE WHEN count(x) < 3 OR min(x) = max(x) THEN NULL ELSE skewness(x) END AS skewness
  FROM v GROUP BY column_name
)
SELECT column_name, coalesce(n, 0)::BIGINT AS n, skewness FROM cols LEFT JOIN s USING (column_name)
