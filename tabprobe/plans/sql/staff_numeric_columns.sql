-- The numeric staff columns in table order.
SELECT id, age, salary, rating, experience, bonus, gross_pay, commission, badge_no, remote, sick_days, incidents, overtime
FROM staff
