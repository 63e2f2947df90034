-- Staff with no gaps: infinities to NULL, numeric gaps to the finite median (0 when none), text gaps to ''.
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
SELECT coalesce(s.id::DOUBLE, m.id, 0.0) AS id, coalesce(s.age::DOUBLE, m.age, 0.0) AS age,
       coalesce(s.salary::DOUBLE, m.salary, 0.0) AS salary, coalesce(s.department, '') AS department,
       coalesce(s.status, '') AS status,
       CASE WHEN isfinite(s.rating) THEN s.rating ELSE coalesce(m.rating, 0.0) END AS rating,
       coalesce(s.experience::DOUBLE, m.experience, 0.0) AS experience, coalesce(s.city, '') AS city,
       coalesce(s.gender, '') AS gender, coalesce(s.bonus::DOUBLE, m.bonus, 0.0) AS bonus,
       CASE WHEN isfinite(s.gross_pay) THEN s.gross_pay ELSE coalesce(m.gross_pay, 0.0) END AS gross_pay,
       CASE WHEN isfinite(s.commission) THEN s.commission ELSE coalesce(m.commission, 0.0) END AS commission,
       coalesce(s.badge_no::DOUBLE, m.badge_no, 0.0) AS badge_no, coalesce(s.remote::DOUBLE, m.remote, 0.0) AS remote,
       coalesce(s.sick_days::DOUBLE, m.sick_days, 0.0) AS sick_days, coalesce(s.incidents::DOUBLE, m.incidents, 0.0) AS incidents,
       CASE WHEN isfinite(s.overtime) THEN s.overtime ELSE coalesce(m.overtime, 0.0) END AS overtime,
       s.hired_at, coalesce(s.notes, '') AS notes
FROM staff s, m
