-- The lines of the scam CSV that have all their fields.
SELECT line_id, file_name, field[1] AS address, field[2] AS id, field[3] AS category, field[4] AS status
FROM (SELECT *, string_split(line, ',') AS field FROM scam_lines)
WHERE len(field) = 4 AND line <> 'Address,Id,Cat,Status'
