-- Staff without its identifier column.
SELECT * EXCLUDE (id) FROM staff
