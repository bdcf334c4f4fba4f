-- The lines of the transaction export that have all their fields, with bad numbers as null.
WITH split AS (
    SELECT *,
        string_split(line, ',') AS field,
        list_transform(field, lambda text: CASE
            WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(text)
        END) AS number,
        floor(TRY_CAST(number[12] AS DECIMAL(38, 20))) AS seconds
    FROM txn_lines
    WHERE line <> 'hash,nonce,block_hash,block_number,transaction_index,from_address,to_address,value,gas,gas_price,'
        || 'input,block_timestamp,max_fee_per_gas,max_priority_fee_per_gas,transaction_type'
)
SELECT line_id, file_name, received_at,
    field[1] AS hash,
    CASE WHEN regexp_full_match(number[4], '[+-]?[0-9]+') THEN TRY_CAST(number[4] AS BIGINT) END AS block_number,
    field[6] AS from_address,
    field[7] AS to_address,
    TRY_CAST(number[8] AS DECIMAL(38, 0)) AS value,
    TRY_CAST(TRY_CAST(number[9] AS DECIMAL(38, 0)) AS BIGINT) AS gas,
    TRY_CAST(number[10] AS DECIMAL(38, 0)) AS gas_price,
    CASE WHEN seconds BETWEEN 0 AND 253402300799 THEN seconds::BIGINT END AS block_timestamp,
    strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month
FROM split
WHERE len(field) = 15
