-- Every numeric staff column, id included, as double with NULL and NaN filled by the median of its finite values.
WITH m AS (
  SELECT
    (SELECT median(id::DOUBLE) FROM staff) AS id, (SELECT median(age::DOUBLE) FROM staff) AS age,
    (SELECT median(salary::DOUBLE) FROM staff) AS salary, (SELECT median(rating) FROM staff WHERE isfinite(rating)) AS rating,
    (SELECT median(experience::DOUBLE) FROM staff) AS experience, (SELECT median(bonus::DOUBLE) FROM staff) AS bonus,
    (SELECT median(gross_pay) FROM staff WHERE isfinite(gross_pay)) AS gross_pay,
    (SELECT median(commission) FROM staff WHERE isfinite(commission)) AS commission,
    (SELECT median(badge_no::DOUBLE) FROM staff) AS badge_no, (SELECT median(remote::DOUBLE) FROM staff) AS remote,
    (SELECT median(sick_days::DOUBLE) FROM staff) AS sick_days, (SELECT median(incidents::DOUBLE) FROM staff) AS incidents,
    (SELECT median(overtime) FROM staff WHERE isfinite(overtime)) AS overtime
)
SELECT coalesce(s.id::DOUBLE, m.id) AS id, coalesce(s.age::DOUBLE, m.age) AS age, coalesce(s.salary::DOUBLE, m.salary) AS salary,
       s.department, s.status,
       CASE WHEN s.rating IS NULL OR isnan(s.rating) THEN coalesce(m.rating, s.rating) ELSE s.rating END AS rating,
       coalesce(s.experience::DOUBLE, m.experience) AS experience, s.city, s.gender, coalesce(s.bonus::DOUBLE, m.bonus) AS bonus,
       CASE WHEN s.gross_pay IS NULL OR isnan(s.gross_pay) THEN coalesce(m.gross_pay, s.gross_pay) ELSE s.gross_pay END AS gross_pay,
       CASE WHEN s.commission IS NULL OR isnan(s.commission) THEN coalesce(m.commission, s.commission) ELSE s.commission END AS commission,
       coalesce(s.badge_no::DOUBLE, m.badge_no) AS badge_no, coalesce(s.remote::DOUBLE, m.remote) AS remote,
       coalesce(s.sick_days::DOUBLE, m.sick_days) AS sick_days, coalesce(s.incidents::DOUBLE, m.incidents) AS incidents,
       CASE WHEN s.overtime IS NULL OR isnan(s.overtime) THEN coalesce(m.overtime, s.overtime) ELSE s.overtime END AS overtime,
       s.hired_at, s.notes
FROM staff s, m
