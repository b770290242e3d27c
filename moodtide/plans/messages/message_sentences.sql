SELECT shard, shard_offset, position, keyword, entry.text AS text, entry.index AS index,
       CASE WHEN entry.index >= 0 THEN entry.matrix[entry.index + 1] END AS confidence
FROM ${published_sentences}
