SELECT shard, shard_offset, id, keyword, text,
       CASE WHEN NOT isnan(sentiment) THEN sentiment END AS sentiment,
       CASE WHEN NOT isnan(weighted) THEN weighted END AS weighted,
       timestamp, day,
       strftime(make_timestamp(timestamp * 1000000), '%Y%m%d%H') AS hour,
       strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS datetime
FROM ${decoded_messages}
