-- The raw row of s5023.
SELECT DISTINCT * FROM titles WHERE show_id = 's5023'
