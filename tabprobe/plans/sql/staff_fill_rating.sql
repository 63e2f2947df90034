-- rating's gaps (NULL, NaN) filled with the median of its finite values.
WITH m AS (SELECT median(rating) AS v FROM staff WHERE isfinite(rating))
SELECT id, age, salary, department, status,
       CASE WHEN rating IS NULL OR isnan(rating) THEN m.v ELSE rating END AS rating,
       experience, city, gender, bonus, gross_pay, commission, badge_no, remote, sick_days, incidents, overtime,
       hired_at, notes
FROM staff, m
