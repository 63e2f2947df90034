-- incidents, whose quartiles coincide, clipped to mean +/- 3 sample deviations.
WITH s AS (SELECT avg(incidents::DOUBLE) AS m, stddev_samp(incidents::DOUBLE) AS sd FROM staff),
b AS (SELECT m - 3 * sd AS lo, m + 3 * sd AS hi FROM s)
SELECT id, age, salary, department, status, rating, experience, city, gender, bonus, gross_pay, commission, badge_no,
       remote, sick_days,
       CASE WHEN incidents IS NULL THEN NULL WHEN incidents < lo THEN lo WHEN incidents > hi THEN hi
            ELSE incidents::DOUBLE END AS incidents,
       overtime, hired_at, notes
FROM staff, b
