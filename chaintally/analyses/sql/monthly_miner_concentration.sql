WITH miners AS (
    SELECT month, miner, sum(size) AS mined FROM distinct_blocks
    WHERE month IS NOT NULL AND size > 0 AND miner IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(mined) OVER ranking AS so_far,
        sum(mined) OVER (PARTITION BY month) AS total
    FROM miners
    WINDOW ranking AS (PARTITION BY month ORDER BY mined DESC, miner)
)
SELECT month, count(*) AS miner_count, sum(mined)::BIGINT AS total_size, arg_min(miner, place) AS top_miner,
    max(mined / total) AS top_share, sum((mined / total) ** 2) AS hhi,
    min(place) FILTER (2 * so_far > total) AS majority_count
FROM ranked
GROUP BY month
