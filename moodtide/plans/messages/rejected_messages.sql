SELECT shard, shard_offset, target,
       CASE WHEN post IS NULL THEN 'bad_json'
            WHEN keyword IS NULL THEN 'no_keyword'
            WHEN ts IS NULL THEN 'no_time'
            WHEN target = 'history'
             AND (sentiment NOT BETWEEN -2 AND 2 OR weighted NOT BETWEEN -2 AND 2) THEN 'bad_score'
            WHEN target = 'archive' AND id IS NULL THEN 'bad_key' END AS reason,
       key, value
FROM (SELECT *, unnest(['history', 'archive']) AS target FROM ${decoded_messages})
WHERE reason IS NOT NULL
