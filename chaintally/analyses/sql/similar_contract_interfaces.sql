WITH interfaces AS (
    SELECT list_sort(list_distinct(function_sighashes)) AS selectors, count(DISTINCT address) AS contracts
    FROM ledger_contracts
    WHERE len(selectors) > 0
    GROUP BY selectors
), pairs AS (
    SELECT array_to_string(a.selectors, ',') AS interface_a, array_to_string(b.selectors, ',') AS interface_b,
        len(list_intersect(a.selectors, b.selectors)) AS shared,
        len(a.selectors) + len(b.selectors) - shared AS either,
        a.contracts AS contracts_a, b.contracts AS contracts_b
    FROM interfaces a JOIN interfaces b ON array_to_string(a.selectors, ',') < array_to_string(b.selectors, ',')
)
SELECT interface_a, interface_b, shared / either AS jaccard, contracts_a, contracts_b
FROM pairs
WHERE shared * 5 >= either * 4
