-- Ten equal-width bins per numeric staff column other than id, empty bins included.
WITH v AS (
  SELECT column_name, x FROM (
    UNPIVOT (SELECT age::DOUBLE AS age, salary::DOUBLE AS salary, rating, experience::DOUBLE AS experience,
                    bonus::DOUBLE AS bonus, gross_pay, commission, badge_no::DOUBLE AS badge_no,
                    remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days, incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(*) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
), r AS (
  SELECT column_name,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY column_name
), edges AS (
  SELECT column_name, i, CASE WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END AS e
  FROM r, range(0, 11) t(i)
), placed AS (
  SELECT v.column_name, count(*) FILTER (WHERE edges.i BETWEEN 1 AND 9 AND edges.e <= v.x) AS bin
  FROM (SELECT row_number() OVER () AS rid, * FROM v) v JOIN edges USING (column_name)
  GROUP BY v.rid, v.column_name
), counts AS (
  SELECT column_name, bin, count(*) AS c FROM placed GROUP BY ALL
)
SELECT a.column_name, a.i::INTEGER AS bin, a.e AS lower, b.e AS upper,
       format('{:.1f}-{:.1f}', round_even(a.e * 10, 0) / 10 + 0.0, round_even(b.e * 10, 0) / 10 + 0.0) AS label,
       coalesce(c, 0)::BIGINT AS count
FROM edges a JOIN edges b ON a.column_name = b.column_name AND b.i = a.i + 1
LEFT JOIN counts ON counts.column_name = a.column_name AND counts.bin = a.i
