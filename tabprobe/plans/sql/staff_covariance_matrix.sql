-- Sample covariance of every ordered pair of numeric staff columns, id included, over pairwise-finite rows.
-- Values are centred first: covariance ignores the shift, and the sums keep their precision.
WITH cols(column_name) AS (
  VALUES ('id'), ('age'), ('salary'), ('rating'), ('experience'), ('bonus'), ('gross_pay'), ('commission'),
         ('badge_no'), ('remote'), ('sick_days'), ('incidents'), ('overtime')
), v AS (
  SELECT rid, column_name, x FROM (
    UNPIVOT (SELECT row_number() OVER () AS rid, id::DOUBLE AS id, age::DOUBLE AS age, salary::DOUBLE AS salary,
                    rating, experience::DOUBLE AS experience, bonus::DOUBLE AS bonus, gross_pay, commission,
                    badge_no::DOUBLE AS badge_no, remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days,
                    incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
), c AS (
  SELECT rid, column_name, x - avg(x) OVER (PARTITION BY column_name) AS x FROM v
), p AS (
  SELECT a.column_name AS x, b.column_name AS y, covar_samp(a.x, b.x) AS cov
  FROM c a JOIN c b USING (rid)
  GROUP BY a.column_name, b.column_name
)
SELECT cx.column_name AS x, cy.column_name AS y, p.cov
FROM cols cx CROSS JOIN cols cy LEFT JOIN p ON p.x = cx.column_name AND p.y = cy.column_name
