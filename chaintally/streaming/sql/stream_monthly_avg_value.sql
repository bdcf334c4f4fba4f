SELECT month, count(*) AS line_count, sum(value) AS total_value, sum(value)::TEXT::DOUBLE / count(*) AS avg_value
FROM parsed_txns
WHERE value IS NOT NULL AND month IS NOT NULL
GROUP BY month
