-- Every block once.
SELECT DISTINCT ON (number) * FROM dated_blocks
