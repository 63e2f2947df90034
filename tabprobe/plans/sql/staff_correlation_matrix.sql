-- Pearson r of every ordered pair of numeric staff columns other than id, over pairwise-finite rows.
WITH cols(column_name, ordinal) AS (
  VALUES ('age', 2), ('salary', 3), ('rating', 6), ('experience', 7), ('bonus', 10), ('gross_pay', 11),
         ('commission', 12), ('badge_no', 13), ('remote', 14), ('sick_days', 15), ('incidents', 16), ('overtime', 17)
), v AS (
  SELECT rid, column_name, x FROM (
    UNPIVOT (SELECT row_number() OVER () AS rid, age::DOUBLE AS age, salary::DOUBLE AS salary, rating,
                    experience::DOUBLE AS experience, bonus::DOUBLE AS bonus, gross_pay, commission,
                    badge_no::DOUBLE AS badge_no, remote::DOUBLE AS remote, sick_days::DOUBLE AS sick_days,
                    incidents::DOUBLE AS incidents, overtime
             FROM staff)
    ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE x)
  WHERE isfinite(x)
), p AS (
  SELECT a.column_name AS x, b.column_name AS y,
         CASE WHEN count(*) < 2 OR var_pop(a.x) = 0 OR var_pop(b.x) = 0 THEN NULL
              ELSE round_even(greatest(-1.0, least(1.0, corr(b.x, a.x))) * 100, 0) / 100 + 0.0 END AS r
  FROM v a JOIN v b USING (rid)
  GROUP BY a.column_name, b.column_name
)
SELECT cx.column_name AS x, cy.column_name AS y, cx.ordinal::INTEGER AS x_ordinal, cy.ordinal::INTEGER AS y_ordinal, p.r
FROM cols cx CROSS JOIN cols cy LEFT JOIN p ON p.x = cx.column_name AND p.y = cy.column_name
