-- One row per distinct staff row.
SELECT DISTINCT * FROM staff
