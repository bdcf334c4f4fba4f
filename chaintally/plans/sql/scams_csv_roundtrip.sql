SELECT nullif(address, '') AS address, nullif(id, '') AS id, nullif(category, '') AS category,
    nullif(status, '') AS status
FROM scam_listings
