-- The lines of the block export that have all their fields, with bad numbers as null.
WITH split AS (
    SELECT *,
        string_split(line, ',') AS field,
        list_transform(field, lambda text: CASE
            WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(text) AS BIGINT)
        END) AS whole
    FROM block_lines
    WHERE line <> 'number,hash,parent_hash,nonce,sha3_uncles,logs_bloom,transactions_root,state_root,receipts_root,'
        || 'miner,difficulty,total_difficulty,size,extra_data,gas_limit,gas_used,timestamp,transaction_count,'
        || 'base_fee_per_gas'
)
SELECT line_id, file_name,
    whole[1] AS number,
    field[5] AS sha3_uncles,
    field[6] AS logs_bloom,
    field[7] AS transactions_root,
    field[8] AS state_root,
    field[9] AS receipts_root,
    field[10] AS miner,
    CASE WHEN regexp_full_match(field[13], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN TRY_CAST(TRY_CAST(trim(field[13]) AS DECIMAL(38, 0)) AS BIGINT)
    END AS size,
    CASE WHEN whole[17] BETWEEN 0 AND 253402300799 THEN whole[17] END AS "timestamp",
    whole[18] AS transaction_count,
    strftime(make_timestamp("timestamp" * 1000000), '%Y-%m') AS month
FROM split
WHERE len(field) = 19
