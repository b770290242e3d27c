WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS posts
    FROM (SELECT DISTINCT keyword, id FROM ${usable_messages} WHERE id IS NOT NULL)
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared,
       a.posts AS posts_a, b.posts AS posts_b, count(*) / (a.posts + b.posts - count(*)) AS jaccard
FROM uses AS a JOIN uses AS b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.posts, b.posts
