WITH texts AS (
    SELECT is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT is_item, id, width,
        unnest(range(len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    -- Windows that follow each other in both texts belong to one match.
    SELECT d.id, i.id::TEXT AS item_id, d.width, d.place, d.place - i.place AS shift,
        d.place - row_number() OVER (PARTITION BY d.id, i.id, d.place - i.place ORDER BY d.place) AS run
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id,
        list_unique(flatten(list(range(place, place + width)))) AS n_hit,
        list_sort(list(DISTINCT item_id)) AS items
    FROM hits
    GROUP BY id
), longest AS (
    SELECT id, count(*) + width - 1 AS length, min(place) AS first
    FROM hits
    GROUP BY id, item_id, width, shift, run
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY length DESC, first) = 1
)
SELECT id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0)::BIGINT AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated,
    coalesce(length, 0) AS longest_match,
    first AS longest_match_start
FROM texts LEFT JOIN totals USING (id) LEFT JOIN longest USING (id)
WHERE NOT is_item
