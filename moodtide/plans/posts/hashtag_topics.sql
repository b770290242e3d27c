WITH RECURSIVE uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS posts FROM ${tagged_posts}
),
links AS (
    SELECT a.tag AS tag, b.tag AS neighbour
    FROM uses AS a JOIN uses AS b ON a.id = b.id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.posts, b.posts
    HAVING count(*) >= 2 AND 10 * count(*) >= a.posts + b.posts - count(*)
),
reached(tag, origin) AS (
    SELECT tag, tag FROM uses
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (tag) WHERE origin < neighbour
)
SELECT tag, topic, count(*) OVER (PARTITION BY topic) AS topic_size, posts
FROM (SELECT tag, min(origin) AS topic FROM reached GROUP BY tag)
JOIN (SELECT DISTINCT tag, posts FROM uses) USING (tag)
