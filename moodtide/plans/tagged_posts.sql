-- The distinct pairs of post and lower-cased tag.
SELECT DISTINCT id, lower(tag) AS tag
FROM (SELECT id, unnest(hashtags) AS tag FROM posts)
WHERE tag IS NOT NULL
