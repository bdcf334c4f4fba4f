SELECT hash, from_address, to_address, value, block_timestamp,
    list_sort(list_distinct(list(id))) AS scam_ids, list_sort(list_distinct(list(category))) AS categories
FROM ledger_txns JOIN scam_listings ON address = to_address
WHERE value > 0
GROUP BY ALL
