WITH counted AS (
    SELECT keyword, (epoch_us(ts) // 60000000 + 1) * 60 AS timestamp, id AS key, sentiment, weighted
    FROM ${tracked_posts}
)
SELECT * FROM ${bucket_means}
