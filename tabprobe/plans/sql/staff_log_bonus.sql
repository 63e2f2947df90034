-- bonus replaced by ln(1 + bonus), unless some bonus is negative.
SELECT id, age, salary, department, status, rating, experience, city, gender,
       CASE WHEN (SELECT min(bonus) FROM staff) < 0 THEN bonus::DOUBLE ELSE ln(1 + bonus::DOUBLE) END AS bonus,
       gross_pay, commission, badge_no, remote, sick_days, incidents, overtime, hired_at, notes
FROM staff
