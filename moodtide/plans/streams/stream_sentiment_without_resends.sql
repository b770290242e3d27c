WITH counted AS (
    SELECT * FROM ${history_messages}
    WHERE key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY keyword, key ORDER BY arrived_at, shard, shard_offset
    ) = 1
)
SELECT * FROM ${bucket_means}
