-- One row per sentence of the messages that have a keyword.
SELECT shard, shard_offset, ts, keyword, unnest(range(len(sentences)))::INT AS position,
       unnest(sentences) AS entry
FROM ${decoded_messages}
WHERE keyword IS NOT NULL
