WITH sides AS (
    SELECT unnest([to_address, from_address]) AS address, unnest([value, -value]) AS change, day
    FROM distinct_txns
    WHERE day IS NOT NULL AND value > 0
)
SELECT address, day, sum(change) AS net_value,
    sum(sum(change)) OVER (PARTITION BY address ORDER BY day) AS running_balance
FROM sides
WHERE address <> ''
GROUP BY address, day
