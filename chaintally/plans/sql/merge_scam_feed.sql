WITH newest AS (
    SELECT * FROM feed_records
    WHERE id IS NOT NULL AND addresses IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_id DESC, map_key DESC) = 1
)
SELECT id, unnest(list_distinct(addresses)) AS address, category, status, 'feed' AS origin FROM newest
UNION
SELECT id, address, category, status, 'list' FROM scam_listings WHERE id NOT IN (SELECT id FROM newest)
