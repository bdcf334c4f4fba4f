WITH texts AS (
    SELECT unnest(string_split(line, ',')[5:9]) AS text, line_id IN (SELECT line_id FROM parsed_blocks) AS is_data
    FROM block_lines
    WHERE len(string_split(line, ',')) = 19
)
SELECT (sum(bits) FILTER (is_data))::BIGINT AS total_bits,
    coalesce(sum(bits) FILTER (NOT is_data), 0)::BIGINT AS header_bits
FROM (SELECT is_data, CASE WHEN text = '' THEN 0 ELSE (length(text) - 2) * 4 END AS bits FROM texts)
HAVING bool_or(is_data)
