-- The typed raw table: one row per distinct raw row.
SELECT DISTINCT * FROM titles
