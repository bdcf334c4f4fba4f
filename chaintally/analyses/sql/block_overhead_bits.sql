SELECT sum(CASE WHEN text <> '' THEN (length(text) - 2) * 4 ELSE 0 END)::BIGINT AS total_bits
FROM (SELECT unnest([sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root]) AS text FROM ledger_blocks)
HAVING count(*) > 0
