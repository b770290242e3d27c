WITH counted AS (
    SELECT keyword, timestamp, shard AS key, sentiment, 0 AS weighted FROM ${sentiment_messages}
),
negative AS (
    SELECT *, timestamp // 60 - row_number() OVER (PARTITION BY keyword ORDER BY timestamp) AS run
    FROM ${bucket_means}
    WHERE sentiment <= -0.2
)
SELECT keyword, min(timestamp) AS first_minute, max(timestamp) AS last_minute,
       sum(count)::BIGINT AS messages, min(sentiment) AS lowest
FROM negative
GROUP BY keyword, run
HAVING count(*) >= 3
