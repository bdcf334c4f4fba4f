SELECT sha256(bytecode) AS code_digest,
    count(DISTINCT address) AS address_count,
    min(address) AS first_address,
    (count(DISTINCT address) - 1) * (length(bytecode) - 2) * 4 AS repeated_bits,
    count(hash) AS call_count,
    coalesce(sum(value), 0) AS total_value
FROM (SELECT DISTINCT address, bytecode FROM ledger_contracts WHERE bytecode NOT IN ('', '0x'))
LEFT JOIN distinct_txns ON address = to_address
GROUP BY bytecode
HAVING address_count > 1
