WITH priced AS (
    SELECT * FROM distinct_txns WHERE gas IS NOT NULL AND gas_price IS NOT NULL
), medians AS (
    SELECT block_number, list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS median_gas_price
    FROM priced
    GROUP BY block_number
    HAVING count(*) >= 5
)
SELECT hash, block_number, from_address, gas_price, median_gas_price,
    ((gas_price - median_gas_price)::HUGEINT * gas)::DECIMAL(38, 0) AS excess_fee
FROM priced JOIN medians USING (block_number)
WHERE median_gas_price > 0 AND gas_price >= 10 * median_gas_price
