-- Values more than three sample deviations from the mean, per numeric staff column other than id.
WITH v AS (
  SELECT column_name, x FROM (
    UNPIVOT (SELECT age::DOUBLE AS age, salary::DOUBLE AS salary, rating, experience::DOUBLE AS experience,
                    bonus::DOUBLE AS bonus, gross_pay, commission, badge_no::DOUBLE AS badge_no,
                    remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days, incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(*) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
), s AS (
  SELECT column_name, count(x) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM v GROUP BY column_name
)
SELECT column_name, n::BIGINT AS n,
       count(*) FILTER (WHERE abs((x - m) / sd) > 3)::BIGINT AS outliers,
       100.0 * count(*) FILTER (WHERE abs((x - m) / sd) > 3) / n AS outlier_pct,
       100.0 * count(*) FILTER (WHERE abs((x - m) / sd) > 3) / n > 5.0 AS fires
FROM v JOIN s USING (column_name)
WHERE n >= 2 AND sd <> 0
GROUP BY column_name, n
