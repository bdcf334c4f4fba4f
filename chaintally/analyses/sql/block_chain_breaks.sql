WITH blocks AS (
    SELECT 'ledger_blocks' AS source, number, hash, parent_hash FROM ledger_blocks
    UNION
    SELECT 'block_headers', number, hash, parent_hash FROM block_headers
)
SELECT b.source, b.number, b.hash, b.parent_hash,
    min(p.hash) FILTER (p.hash IS DISTINCT FROM b.parent_hash) AS previous_hash,
    count(*) FILTER (p.hash IS DISTINCT FROM b.parent_hash) AS previous_count,
    CASE
        WHEN coalesce(b.parent_hash, '') = '' THEN 'no_parent_hash'
        WHEN bool_or(p.hash = b.parent_hash) THEN 'fork'
        WHEN EXISTS (SELECT 1 FROM blocks k WHERE k.source = b.source AND k.hash = b.parent_hash)
            THEN 'misplaced_parent'
        ELSE 'unknown_parent'
    END AS finding
FROM blocks b JOIN blocks p ON p.source = b.source AND p.number = b.number - 1
GROUP BY b.source, b.number, b.hash, b.parent_hash
HAVING previous_count > 0
