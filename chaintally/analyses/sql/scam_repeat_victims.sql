WITH pairs AS (
    SELECT from_address, address, id, category, value, row_number() OVER (PARTITION BY hash) = 1 AS is_first
    FROM distinct_txns JOIN scam_listings ON address = to_address
    WHERE value > 0 AND from_address <> '' AND from_address NOT IN (SELECT address FROM scam_listings)
)
SELECT from_address,
    count(DISTINCT address) AS address_count,
    count(DISTINCT id) AS scam_count,
    count(*) FILTER (is_first) AS payment_count,
    sum(value) FILTER (is_first) AS lost_value,
    list_sort(list_distinct(list(category))) AS categories
FROM pairs
GROUP BY from_address
HAVING address_count > 1
