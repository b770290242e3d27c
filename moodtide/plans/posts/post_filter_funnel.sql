WITH texts AS (SELECT *, is_retweet IS NULL OR lang IS NULL AS is_incomplete FROM posts)
SELECT keyword, count(id) AS matched,
       count(id) FILTER (is_incomplete) AS incomplete,
       count(id) FILTER (NOT is_incomplete AND is_retweet) AS retweets,
       count(id) FILTER (NOT is_retweet AND lower(lang) <> 'en') AS other_language,
       count(id) FILTER (NOT is_retweet AND lower(lang) = 'en') AS kept
FROM texts
JOIN ${text_matches} USING (text)
RIGHT JOIN (SELECT DISTINCT keyword FROM tracks) USING (keyword)
GROUP BY keyword
