WITH marked AS (
    SELECT t.from_address, t.to_address, t.value, EXISTS (
        SELECT 1 FROM distinct_transfers back
        WHERE back.from_address = t.to_address AND back.to_address = t.from_address AND back.value = t.value
            AND back.block_timestamp - t.block_timestamp BETWEEN 0 AND 604800
    ) AS returned
    FROM distinct_transfers t
    WHERE t.block_timestamp IS NOT NULL
)
SELECT from_address, to_address, count(*) AS transfer_count,
    count(*) FILTER (returned) AS returned_count, sum(value) FILTER (returned) AS returned_value
FROM marked
GROUP BY ALL
HAVING returned_count > 0
