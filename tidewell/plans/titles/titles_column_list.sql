-- Columns in table order.
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name
FROM information_schema.columns WHERE table_name = 'titles' ORDER BY ordinal_position
