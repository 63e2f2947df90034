-- Which staff columns keep at least floor(rows * 0.5) present values (not NULL, not NaN).
WITH p AS (
  SELECT * FROM (VALUES
    ('id', 1, (SELECT count(id) FROM staff)),
    ('age', 2, (SELECT count(age) FROM staff)),
    ('salary', 3, (SELECT count(salary) FROM staff)),
    ('department', 4, (SELECT count(department) FROM staff)),
    ('status', 5, (SELECT count(status) FROM staff)),
    ('rating', 6, (SELECT count(rating) FILTER (WHERE NOT isnan(rating)) FROM staff)),
    ('experience', 7, (SELECT count(experience) FROM staff)),
    ('city', 8, (SELECT count(city) FROM staff)),
    ('gender', 9, (SELECT count(gender) FROM staff)),
    ('bonus', 10, (SELECT count(bonus) FROM staff)),
    ('gross_pay', 11, (SELECT count(gross_pay) FILTER (WHERE NOT isnan(gross_pay)) FROM staff)),
    ('commission', 12, (SELECT count(commission) FILTER (WHERE NOT isnan(commission)) FROM staff)),
    ('badge_no', 13, (SELECT count(badge_no) FROM staff)),
    ('remote', 14, (SELECT count(remote) FROM staff)),
    ('sick_days', 15, (SELECT count(sick_days) FROM staff)),
    ('incidents', 16, (SELECT count(incidents) FROM staff)),
    ('overtime', 17, (SELECT count(overtime) FILTER (WHERE NOT isnan(overtime)) FROM staff)),
    ('hired_at', 18, (SELECT count(hired_at) FROM staff)),
    ('notes', 19, (SELECT count(notes) FROM staff))
  ) t(column_name, ordinal, present)
), l AS (SELECT floor((SELECT count(*) FROM staff) * 0.5)::BIGINT AS lim)
SELECT column_name, ordinal::INTEGER AS ordinal, present::BIGINT AS present, lim AS "limit", present >= lim AS kept
FROM p, l
