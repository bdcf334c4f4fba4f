SELECT category, sum(value) AS total_value FROM scam_payment_pairs GROUP BY ALL
