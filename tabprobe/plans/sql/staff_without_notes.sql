-- Staff without the notes column.
SELECT * EXCLUDE (notes) FROM staff
