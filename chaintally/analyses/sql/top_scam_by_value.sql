SELECT id, sum(value) AS total_value FROM scam_payment_pairs GROUP BY id ORDER BY total_value DESC, id LIMIT 1
