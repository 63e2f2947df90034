-- Pearson r of every ordered pair of numeric lineitem columns, over pairwise-finite rows.
WITH cols(column_name, ordinal) AS (
  VALUES ('l_orderkey', 1), ('l_partkey', 2), ('l_suppkey', 3), ('l_linenumber', 4), ('l_quantity', 5),
         ('l_extendedprice', 6), ('l_discount', 7), ('l_tax', 8)
), v AS (
  SELECT rid, column_name, x FROM (
    UNPIVOT (SELECT row_number() OVER () AS rid, l_orderkey::DOUBLE AS l_orderkey, l_partkey::DOUBLE AS l_partkey,
                    l_suppkey::DOUBLE AS l_suppkey, l_linenumber::DOUBLE AS l_linenumber, l_quantity,
                    l_extendedprice, l_discount, l_tax
             FROM lineitem)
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
