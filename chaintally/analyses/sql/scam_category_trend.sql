SELECT category, month, total_value,
    total_value::TEXT::DOUBLE / nullif(sum(total_value) OVER (PARTITION BY month), 0)::TEXT::DOUBLE AS month_share,
    sum(total_value) OVER (PARTITION BY category ORDER BY month) AS running_value
FROM scam_value_by_category_month
