-- The archive rows that the message log gives.
SELECT day, strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp,
       id, keyword, text
FROM ${usable_messages}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY day, id ORDER BY arrived_at DESC, shard DESC, shard_offset DESC
) = 1
