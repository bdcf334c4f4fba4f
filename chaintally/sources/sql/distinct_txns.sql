-- Every transaction once.
SELECT DISTINCT ON (hash) * FROM dated_txns
