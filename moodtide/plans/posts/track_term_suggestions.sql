WITH RECURSIVE uses AS ${tagged_posts},
edges AS (
    SELECT a.tag AS tag, b.tag AS target,
           0.85 * count(*) / sum(count(*)) OVER (PARTITION BY a.tag) AS share
    FROM uses AS a JOIN uses AS b ON a.id = b.id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag
),
moves AS (
    SELECT * FROM edges
    UNION ALL
    SELECT DISTINCT tag, 'tea', 0.15 FROM edges
    UNION ALL
    SELECT 'tea', 'tea', 1 WHERE 'tea' NOT IN (SELECT tag FROM edges)
),
walk(step, tag, score) AS (
    SELECT 0, 'tea', 1::DOUBLE
    UNION ALL
    SELECT step + 1, target, sum(score * share)
    FROM walk JOIN moves USING (tag)
    WHERE step < 10
    GROUP BY step, target
)
SELECT tag, score FROM walk WHERE step = 10
