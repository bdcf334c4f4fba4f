SELECT month, sum(value)::TEXT::DOUBLE / count(*) AS avg_value
FROM dated_txns
WHERE month IS NOT NULL AND value IS NOT NULL
GROUP BY month
