SELECT status, category, month, total_value,
    (row_number() OVER (PARTITION BY status ORDER BY month, category NULLS FIRST))::INT AS position
FROM scam_value_by_category_status_month
WHERE status IN ('Active', 'Inactive', 'Suspended', 'Offline')
