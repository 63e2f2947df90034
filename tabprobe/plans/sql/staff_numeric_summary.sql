-- Mean, median and sample deviation (2 decimals, ties to even), min and max of
-- every numeric staff column other than id, over finite values.
WITH cols(column_name, ordinal) AS (
  VALUES ('age', 2), ('salary', 3), ('rating', 6), ('experience', 7), ('bonus', 10), ('gross_pay', 11),
         ('commission', 12), ('badge_no', 13), ('remote', 14), ('sick_days', 15), ('incidents', 16), ('overtime', 17)
), v AS (
  SELECT column_name, x FROM (
    UNPIVOT (SELECT age::DOUBLE AS age, salary::DOUBLE AS salary, rating, experience::DOUBLE AS experience,
                    bonus::DOUBLE AS bonus, gross_pay, commission, badge_no::DOUBLE AS badge_no,
                    remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days, incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(*) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
)
SELECT column_name, ordinal::INTEGER AS ordinal,
       round_even(avg(x) * 100, 0) / 100 + 0.0 AS mean,
       round_even(median(x) * 100, 0) / 100 + 0.0 AS median,
       round_even(stddev_samp(x) * 100, 0) / 100 + 0.0 AS std,
       min(x) AS min, max(x) AS max
FROM v JOIN cols USING (column_name)
GROUP BY column_name, ordinal
