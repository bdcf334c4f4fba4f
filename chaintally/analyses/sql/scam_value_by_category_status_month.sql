SELECT category, status, month, sum(value) AS total_value FROM scam_payment_pairs GROUP BY ALL
