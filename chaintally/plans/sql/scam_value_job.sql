WITH pairs AS (
    SELECT id, category, status, month, value
    FROM parsed_txns JOIN parsed_scams ON address = to_address
    WHERE value IS NOT NULL AND month IS NOT NULL
)
SELECT 'scam_value_by_category_status_month' AS analysis, category, status, month, NULL::VARCHAR AS id,
    sum(value) AS total_value
FROM pairs GROUP BY category, status, month
UNION ALL
SELECT 'scam_value_by_category', category, NULL, NULL, NULL, sum(value) FROM pairs GROUP BY category
UNION ALL
SELECT 'scam_value_by_category_month', category, NULL, month, NULL, sum(value) FROM pairs GROUP BY category, month
UNION ALL
SELECT 'scam_value_by_category_status', category, status, NULL, NULL, sum(value) FROM pairs GROUP BY category, status
UNION ALL
SELECT 'scam_monthly_value', NULL, NULL, month, NULL, sum(value) FROM pairs GROUP BY month
UNION ALL
(SELECT 'top_scam_by_value', NULL, NULL, NULL, id, sum(value) FROM pairs GROUP BY id ORDER BY 6 DESC, id LIMIT 1)
