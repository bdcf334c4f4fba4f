SELECT category, status, total_value,
    (row_number() OVER (ORDER BY status NULLS FIRST, category NULLS FIRST))::INT AS position
FROM scam_value_by_category_status
