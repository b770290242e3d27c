SELECT id, unnest(range(len(tags)))::INT AS position, unnest(tags) AS tag, extracted
FROM (
    SELECT id, hashtags IS NULL AS extracted,
           CASE WHEN extracted
                THEN regexp_extract_all(text, '(?:^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)', 1)
                ELSE [tag FOR tag IN hashtags IF tag IS NOT NULL] END AS tags
    FROM posts
)
