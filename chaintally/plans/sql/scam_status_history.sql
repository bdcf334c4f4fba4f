WITH sightings AS (
    SELECT id, fetched_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS seen, status FROM feed_records
    WHERE id IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY feed_id DESC, status DESC) = 1
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY seen)
            - row_number() OVER (PARTITION BY id, status ORDER BY seen) AS run
    FROM sightings
)
SELECT id, min(seen) AS valid_from, lead(min(seen)) OVER (PARTITION BY id ORDER BY min(seen)) AS valid_to,
    status, count(*) AS sightings
FROM runs
GROUP BY id, status, run
