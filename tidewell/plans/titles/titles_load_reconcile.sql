-- Row counts of the source and the loaded copy.
SELECT source_rows, loaded_rows, source_rows - loaded_rows AS missing_rows, source_rows = loaded_rows AS complete
FROM (SELECT (SELECT count(*) FROM titles) AS source_rows, (SELECT count(*) FROM titles_loaded) AS loaded_rows)
