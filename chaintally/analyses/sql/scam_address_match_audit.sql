WITH spellings AS (
    SELECT address,
        translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal_address,
        address IN (SELECT address FROM scam_listings) AS matched
    FROM (SELECT address FROM scam_listings UNION SELECT to_address FROM ledger_txns)
)
SELECT normal_address,
    count(*) FILTER (matched) AS matched_count,
    coalesce(sum(value) FILTER (matched), 0) AS matched_value,
    count(*) FILTER (NOT matched) AS missed_count,
    coalesce(sum(value) FILTER (NOT matched), 0) AS missed_value
FROM distinct_txns JOIN spellings ON address = to_address
WHERE value IS NOT NULL AND normal_address IN (SELECT normal_address FROM spellings WHERE matched)
GROUP BY normal_address
HAVING missed_count > 0
