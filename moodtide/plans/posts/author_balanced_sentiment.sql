SELECT keyword, sum(n)::BIGINT AS posts, count(*) AS authors, max(n) / sum(n) AS top_author_share,
       round(sum(n * mean) / sum(n), 9) + 0 AS sentiment,
       round(avg(mean), 9) + 0 AS balanced_sentiment
FROM (
    SELECT keyword, count(*) AS n, avg(sentiment) AS mean
    FROM ${tracked_posts}
    GROUP BY keyword, author_id
)
GROUP BY keyword
