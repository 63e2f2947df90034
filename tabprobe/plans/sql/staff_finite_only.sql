-- NaN and infinities in staff's floating columns become NULL.
SELECT id, age, salary, department, status, CASE WHEN isfinite(rating) THEN rating END AS rating, experience, city,
       gender, bonus, CASE WHEN isfinite(gross_pay) THEN gross_pay END AS gross_pay,
       CASE WHEN isfinite(commission) THEN commission END AS commission, badge_no, remote, sick_days, incidents,
       CASE WHEN isfinite(overtime) THEN overtime END AS overtime, hired_at, notes
FROM staff
