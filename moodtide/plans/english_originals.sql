-- The posts that get scored.
SELECT * FROM posts WHERE text IS NOT NULL AND NOT is_retweet AND lower(lang) = 'en'
