WITH sent AS (
    SELECT from_address, day, min(day) OVER (PARTITION BY from_address) AS first_day
    FROM dated_txns
    WHERE day IS NOT NULL AND from_address <> ''
), active AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort, date_diff('month', first_day, day)::INT AS months_since,
        count(DISTINCT from_address) AS active_senders
    FROM sent
    GROUP BY ALL
)
SELECT *, first(active_senders) OVER (PARTITION BY cohort ORDER BY months_since) AS cohort_size,
    active_senders / cohort_size AS retention
FROM active
