-- Every transaction row with a value and a time, once for each listing of its recipient.
SELECT s.id, s.category, s.status, t.month, t.value
FROM dated_txns t JOIN scam_listings s ON s.address = t.to_address
WHERE t.value IS NOT NULL AND t.month IS NOT NULL
