-- Constant or two-valued numeric staff columns, and tiny coefficients of variation, over finite values.
WITH v AS (
  SELECT column_name, x FROM (
    UNPIVOT (SELECT age::DOUBLE AS age, salary::DOUBLE AS salary, rating, experience::DOUBLE AS experience,
                    bonus::DOUBLE AS bonus, gross_pay, commission, badge_no::DOUBLE AS badge_no,
                    remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days, incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(*) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
), s AS (
  SELECT column_name, count(DISTINCT x) AS distinct_values, avg(x) AS mean, stddev_samp(x) AS std FROM v GROUP BY column_name
), c AS (
  SELECT *, CASE WHEN mean = 0 OR std IS NULL THEN NULL ELSE std / abs(mean) END AS cv,
         coalesce(std = 0, false) OR distinct_values <= 2 AS near_constant
  FROM s
)
SELECT column_name, distinct_values::BIGINT AS "distinct", mean, std, cv, near_constant,
       (NOT near_constant) AND mean <> 0 AND coalesce(cv < 0.001, false) AS low_cv
FROM c
