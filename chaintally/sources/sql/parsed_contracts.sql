-- The lines of the contract export that have all their fields.
SELECT line_id, file_name,
    field[1] AS address,
    field[2] AS bytecode,
    CASE field[4] WHEN 'True' THEN true WHEN 'False' THEN false END AS is_erc20,
    CASE field[5] WHEN 'True' THEN true WHEN 'False' THEN false END AS is_erc721,
    CASE WHEN regexp_full_match(field[6], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(field[6]) AS BIGINT) END AS block_number
FROM (SELECT *, string_split(line, ',') AS field FROM contract_lines)
WHERE len(field) = 6 AND line <> 'address,bytecode,function_sighashes,is_erc20,is_erc721,block_number'
