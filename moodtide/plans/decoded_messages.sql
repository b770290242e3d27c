-- Every message with the fields of its value, and the end of its minute as `timestamp`.
SELECT *,
       CASE WHEN regexp_full_match(key, '[0-9]+') THEN try_cast(key AS BIGINT) END AS id,
       post ->> 'keyword' AS keyword,
       post ->> 'text' AS text,
       CASE WHEN json_type(post, 'sentiment') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              OR (post ->> 'sentiment') = 'NaN'
            THEN try_cast(post ->> 'sentiment' AS DOUBLE) END AS sentiment,
       CASE WHEN json_type(post, 'weighted') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              OR (post ->> 'weighted') = 'NaN'
            THEN try_cast(post ->> 'weighted' AS DOUBLE) END AS weighted,
       from_json(post -> 'tags', '["VARCHAR"]') AS tags,
       from_json(post -> 'sentences',
                 '[{"text": "VARCHAR", "index": "INTEGER", "matrix": ["DOUBLE"]}]') AS sentences,
       strftime(make_timestamp(timestamp * 1000000), '%Y%m%d') AS day
FROM (
    SELECT *,
           CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END AS post,
           (epoch_us(ts) // 60000000 + 1) * 60 AS timestamp
    FROM messages
)
