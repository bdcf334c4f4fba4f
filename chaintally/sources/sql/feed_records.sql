-- The records of all downloads that are valid JSON.
WITH entries AS (
    SELECT feed_id, fetched_at, unnest(map_entries(CAST(document -> 'result' AS MAP(VARCHAR, JSON)))) AS entry
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM scam_feeds)
    WHERE json_type(document -> 'result') = 'OBJECT'
)
SELECT feed_id, fetched_at,
    entry.key AS map_key,
    entry.value ->> 'id' AS id,
    CAST(entry.value -> 'addresses' AS VARCHAR[]) AS addresses,
    entry.value ->> 'category' AS category,
    entry.value ->> 'status' AS status
FROM entries
