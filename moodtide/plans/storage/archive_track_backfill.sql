WITH texts AS (SELECT day, text, keyword AS own FROM post_archive)
SELECT keyword, day, count(*) AS matched, count(*) FILTER (own = keyword) AS stored,
       count(*) FILTER (own IS DISTINCT FROM keyword) AS recovered
FROM texts JOIN ${text_matches} USING (text)
GROUP BY keyword, day
