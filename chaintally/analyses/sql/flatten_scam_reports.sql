SELECT feed_id, unnest(addresses) AS address, id, category, status FROM feed_records
