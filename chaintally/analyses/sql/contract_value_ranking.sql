WITH totals AS (
    SELECT address, coalesce(sum(value), 0) AS total_value
    FROM ledger_contracts LEFT JOIN ledger_txns ON address = to_address
    GROUP BY address
)
SELECT address, row_number() OVER ranking AS position, total_value,
    sum(total_value) OVER ranking AS running_value,
    running_value::TEXT::DOUBLE / nullif(sum(total_value) OVER (), 0)::TEXT::DOUBLE AS running_share
FROM totals
WINDOW ranking AS (ORDER BY total_value DESC, address)
