-- sick_days clipped to its interquartile fences; every other column unchanged.
WITH q AS (
  SELECT quantile_cont(sick_days::DOUBLE, 0.25) AS q1, quantile_cont(sick_days::DOUBLE, 0.75) AS q3
  FROM staff WHERE sick_days IS NOT NULL
), b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT id, age, salary, department, status, rating, experience, city, gender, bonus, gross_pay, commission, badge_no,
       remote,
       CASE WHEN sick_days IS NULL THEN NULL WHEN sick_days < lo THEN lo WHEN sick_days > hi THEN hi
            ELSE sick_days::DOUBLE END AS sick_days,
       incidents, overtime, hired_at, notes
FROM staff, b
