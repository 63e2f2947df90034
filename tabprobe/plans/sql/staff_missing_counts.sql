-- Missing cells (NULL, or NaN in floating columns) per staff column and in total.
WITH m AS (
  SELECT * FROM (VALUES
    ('id', 1, (SELECT count(*) FILTER (WHERE id IS NULL) FROM staff)),
    ('age', 2, (SELECT count(*) FILTER (WHERE age IS NULL) FROM staff)),
    ('salary', 3, (SELECT count(*) FILTER (WHERE salary IS NULL) FROM staff)),
    ('department', 4, (SELECT count(*) FILTER (WHERE department IS NULL) FROM staff)),
    ('status', 5, (SELECT count(*) FILTER (WHERE status IS NULL) FROM staff)),
    ('rating', 6, (SELECT count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) FROM staff)),
    ('experience', 7, (SELECT count(*) FILTER (WHERE experience IS NULL) FROM staff)),
    ('city', 8, (SELECT count(*) FILTER (WHERE city IS NULL) FROM staff)),
    ('gender', 9, (SELECT count(*) FILTER (WHERE gender IS NULL) FROM staff)),
    ('bonus', 10, (SELECT count(*) FILTER (WHERE bonus IS NULL) FROM staff)),
    ('gross_pay', 11, (SELECT count(*) FILTER (WHERE gross_pay IS NULL OR isnan(gross_pay)) FROM staff)),
    ('commission', 12, (SELECT count(*) FILTER (WHERE commission IS NULL OR isnan(commission)) FROM staff)),
    ('badge_no', 13, (SELECT count(*) FILTER (WHERE badge_no IS NULL) FROM staff)),
    ('remote', 14, (SELECT count(*) FILTER (WHERE remote IS NULL) FROM staff)),
    ('sick_days', 15, (SELECT count(*) FILTER (WHERE sick_days IS NULL) FROM staff)),
    ('incidents', 16, (SELECT count(*) FILTER (WHERE incidents IS NULL) FROM staff)),
    ('overtime', 17, (SELECT count(*) FILTER (WHERE overtime IS NULL OR isnan(overtime)) FROM staff)),
    ('hired_at', 18, (SELECT count(*) FILTER (WHERE hired_at IS NULL) FROM staff)),
    ('notes', 19, (SELECT count(*) FILTER (WHERE notes IS NULL) FROM staff))
  ) t(column_name, ordinal, missing)
)
SELECT column_name, ordinal::INTEGER AS ordinal, missing::BIGINT AS missing,
       (SELECT sum(missing) FROM m)::BIGINT AS total_missing,
       ((SELECT count(*) FROM staff) * 19)::BIGINT AS cells
FROM m
