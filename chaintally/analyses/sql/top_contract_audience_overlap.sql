WITH audiences AS (
    SELECT to_address AS address, list(DISTINCT from_address) AS senders
    FROM ledger_txns
    WHERE from_address <> '' AND to_address IN (SELECT address FROM ledger_contracts)
    GROUP BY to_address
), leaders AS (
    SELECT * FROM audiences ORDER BY len(senders) DESC, address LIMIT 10
)
SELECT l.address AS leader, o.address AS other_address,
    len(list_intersect(l.senders, o.senders)) AS shared_senders,
    shared_senders / len(l.senders) AS leader_share,
    shared_senders / (len(l.senders) + len(o.senders) - shared_senders) AS jaccard
FROM leaders l JOIN audiences o ON o.address <> l.address
WHERE shared_senders > 0
