WITH places AS (
    SELECT date_trunc('month', day) AS start, address, sum(value) AS total_value,
        row_number() OVER (PARTITION BY date_trunc('month', day) ORDER BY sum(value) DESC, address) AS place
    FROM dated_txns JOIN ledger_contracts ON address = to_address
    WHERE value IS NOT NULL AND day IS NOT NULL
    GROUP BY start, address
)
SELECT strftime(this.start, '%Y-%m') AS month, this.place::INT AS position, this.address, this.total_value,
    earlier.place AS previous_position
FROM places this
LEFT JOIN places earlier ON earlier.address = this.address AND earlier.start + INTERVAL 1 MONTH = this.start
WHERE this.place <= 10
