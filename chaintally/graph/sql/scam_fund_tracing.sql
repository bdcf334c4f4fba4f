WITH RECURSIVE arrivals AS (
    SELECT address, 0 AS hops, -1::BIGINT AS arrival FROM scam_listings
    UNION
    SELECT to_address, hops + 1, block_timestamp
    FROM arrivals JOIN distinct_transfers ON from_address = address AND block_timestamp >= arrival
    WHERE hops < 6
)
SELECT address, min(hops) AS hops, min(arrival) AS first_timestamp
FROM arrivals
GROUP BY address
HAVING min(hops) > 0
